"""Business rules and constants for the indicator models."""

from dataclasses import dataclass

# Row-level quality flags and batch-level quality statuses.
PASSED = "PASSED"
FAILED = "FAILED"
REVIEW = "REVIEW"
WARNING = "WARNING"
QUALITY_THRESHOLD = 99

# Metadata values: the units that identify an unemployment rate, and the placeholder for a missing source.
UNEMPLOYMENT_UNITS = "Percent of Labor Force"
UNKNOWN_SOURCE = "UNKNOWN"

# Publication frequencies, as they appear in the series metadata.
FREQUENCIES = ("Daily", "Weekly", "Monthly", "Quarterly", "Annual")

# Regime labels from the most to the least severe.
REGIMES = ("RECESSION SIGNAL", "ELEVATED RISK", "WATCH", "NORMAL")


@dataclass(frozen=True)
class Rules:
    """Model parameters and thresholds. Window sizes are measured in rows, not calendar time."""

    focus_series: str = "UNRATE"
    year_rows: int = 12
    short_rows: int = 3
    regime_thresholds: tuple[float, float, float] = (0.5, 0.3, 0.1)
    upper_band: float = 1.05
    lower_band: float = 0.95

    def __post_init__(self) -> None:
        if not 1 <= self.short_rows <= self.year_rows:
            raise ValueError("short_rows must lie between 1 and year_rows")
        thresholds = list(self.regime_thresholds)
        if len(thresholds) != len(REGIMES) - 1 or thresholds != sorted(
            thresholds, reverse=True
        ):
            raise ValueError(
                f"regime_thresholds must be the falling lower limits of {', '.join(REGIMES[:-1])}"
            )

    @property
    def signal_threshold(self) -> float:
        return self.regime_thresholds[0]


DEFAULT_RULES = Rules()
