"""Business cycle analysis: turning point detection and comparison of series across national downturns."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    when,
)

from bellwether.functions.dates import month_number, month_start
from bellwether.operators.recursions import apply_per_series
from bellwether.operators.series import last_row_per_month, passed_rows
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.session import broadcast_if_small


class _Turn(NamedTuple):
    month: int
    value: float
    sign: int

    def exceeds(self, other: "_Turn") -> bool:
        return self.sign * self.value > self.sign * other.value


def _local_extrema(month: np.ndarray, value: np.ndarray, reach: int) -> list[_Turn]:
    radius = int(np.ceil(reach / np.median(np.diff(month))))
    if len(value) <= 2 * radius:
        return []
    windows = sliding_window_view(value, 2 * radius + 1)
    before = windows[:, :radius]
    center = windows[:, radius]
    after = windows[:, radius + 1 :]
    signs = ((center > before.max(axis=1)) & (center >= after.max(axis=1))).astype(int)
    signs -= (center < before.min(axis=1)) & (center <= after.min(axis=1))
    turns = map(_Turn, month[radius:-radius].tolist(), center.tolist(), signs.tolist())
    return [
        turn
        for turn in turns
        if turn.sign and month[0] + reach <= turn.month <= month[-1] - reach
    ]


def _censor_turning_points(
    candidates: list[_Turn], min_phase: int, min_cycle: int
) -> list[_Turn]:
    turns: list[_Turn] = []
    for turn in candidates:
        if not turns:
            turns.append(turn)
        elif turn.sign == turns[-1].sign:
            turns[-1] = turn if turn.exceeds(turns[-1]) else turns[-1]
        elif (
            turn.exceeds(turns[-1])
            and turn.month - turns[-1].month >= min_phase
            and (len(turns) < 2 or turn.month - turns[-2].month >= min_cycle)
        ):
            turns.append(turn)
        elif len(turns) > 1 and turn.exceeds(turns[-2]):
            # The last phase was a temporary reversal, so merge it into the preceding phase.
            turns[-2:] = [turn]
    return turns


def turning_points(
    fact_df: DataFrame, reach: int = 5, min_phase: int = 5, min_cycle: int = 15
) -> DataFrame:
    """Detect peaks and troughs per series (Bry and Boschan, 1971), with the preceding phase's length and change.

    A candidate peak is a monthly value greater than the previous `reach` months and no less than the next `reach`.
    Both windows must be complete; for lower-frequency series they default to two quarters or one year. Troughs are
    symmetric. Peaks and troughs must alternate, with each peak above its adjacent troughs, at least `min_phase`
    months between consecutive turning points and at least `min_cycle` between those of the same type. Conflicts
    resolve to the more extreme candidate, with ties going to the earlier one.
    """

    def detect_turning_points(month: np.ndarray, value: np.ndarray, **_) -> dict:
        is_last_in_month = np.append(np.diff(month) > 0, True)
        month = month[is_last_in_month]
        value = value[is_last_in_month]
        turns = (
            _censor_turning_points(
                _local_extrema(month, value, reach), min_phase, min_cycle
            )
            if len(month) > 2
            else []
        )
        if not turns:
            return {}
        months, values, signs = map(np.array, zip(*turns))
        phases = {
            "phase_months": np.diff(months, prepend=np.nan),
            "phase_change": np.diff(values, prepend=np.nan),
        }
        return {
            "month": months,
            "turn": np.where(signs > 0, "peak", "trough"),
            "value": values,
        } | phases

    passed_df = passed_rows(fact_df).withColumn(
        "month", month_number("observation_date")
    )
    schema = (
        "month int, turn string, value double, phase_months int, phase_change double"
    )
    turns_df = apply_per_series(
        passed_df, "observation_date", detect_turning_points, schema
    )
    return turns_df.withColumn("month", month_start(col("month"))).withColumnRenamed(
        "month", "month_start"
    )


def downturn_paths(
    fact_df: DataFrame,
    labels_df: DataFrame,
    months_before: int = 12,
    months_after: int = 24,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Align each series' monthly values on the start of each focus series downturn and compare with earlier ones.

    `change` is relative to the series' last value in the `months_before` months preceding the start. A series with
    no such baseline has no rows for that downturn. `earlier_mean_change` is the series' mean change at the same
    month offset in earlier downturns.
    """
    offset = col("months_from_start")
    start = col("start")
    starts_df = labels_df.filter(col("series_id") == rules.focus_series).select(
        month_number("start_date").alias("start")
    )
    calendar_df = starts_df.distinct().withColumn(
        "months_from_start", explode(sequence(lit(-months_before), lit(months_after)))
    )
    base_value = max_by("value", when(offset < 0, offset)).over(
        Window.partitionBy("series_id", start)
    )
    prior_window = (
        Window.partitionBy("series_id", offset)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        last_row_per_month(passed_rows(fact_df))
        .join(
            broadcast_if_small(calendar_df.withColumn("month", start + offset)), "month"
        )
        .withColumn("base_value", base_value)
        .filter(isnotnull("base_value"))
        .withColumn("change", col("value") - col("base_value"))
        .select(
            "series_id",
            month_start(start).alias("downturn_start"),
            offset,
            "value",
            "base_value",
            "change",
            count("*").over(prior_window).alias("earlier_downturns"),
            avg("change").over(prior_window).alias("earlier_mean_change"),
        )
    )
