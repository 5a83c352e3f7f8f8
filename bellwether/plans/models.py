"""The four models: staging, two intermediate views and the dashboard mart.

Models are defined in SQL because the catalog stores views as SQL. The three views form a dependency chain.
The functions at the end apply the same SQL to DataFrames, for use without a catalog.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bellwether.functions import formulas, metrics
from bellwether.operators.hot_keys import find_hot_keys, skew_safe_left_join
from bellwether.operators.long_series import LONG_SERIES_ROWS, apply_by_decade
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.schemas import FACT_KEY
from bellwether.session import broadcast_if_small, run_concurrently
from bellwether.sources.stored import BY_DECADE
from bellwether.sources.warehouse import Table

_CALENDAR_FIELDS = ", ".join(
    f"{part}(observation_date) AS obs_{part}" for part in ("year", "month", "quarter")
)
_ALONG_SERIES = "PARTITION BY series_id ORDER BY observation_date"


@dataclass(frozen=True)
class Model:
    """A model's catalog name and layer. Its data tests expect `key` to be unique and `required` to be non-null."""

    name: str
    layer: str
    key: tuple[str, ...]
    required: str


@dataclass(frozen=True)
class View(Model):
    """A model stored as a view. `sql` returns its query, with a `{source}` placeholder for the input."""

    sql: Callable[[Rules], str]

    def over(self, source: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        return source.sparkSession.sql(self.sql(rules), source=source)


def _trailing_window_sql(window_size: int) -> str:
    return f"{_ALONG_SERIES} ROWS {window_size - 1} PRECEDING"


def _staging_sql(rules: Rules) -> str:
    return f"""
        SELECT series_id, observation_date, value AS observation_value,
               captured_date, captured_ts, is_revised, quality_flag, {_CALENDAR_FIELDS}
        FROM {{source}}
        WHERE {formulas.IS_PASSED}"""


def _changes_sql(rules: Rules) -> str:
    # Recompute the calendar fields after the window to keep them out of the shuffle.
    return f"""
        SELECT *, {_CALENDAR_FIELDS},
               {formulas.pct_change("current_value", "value_1yr_ago")} AS yoy_change_pct,
               {formulas.pct_change("current_value", "value_1mo_ago")} AS mom_change_pct
        FROM (SELECT series_id, observation_date, observation_value AS current_value,
                     lag(observation_value, {rules.year_rows}) OVER ({_ALONG_SERIES}) AS value_1yr_ago,
                     lag(observation_value) OVER ({_ALONG_SERIES}) AS value_1mo_ago,
                     avg(observation_value) OVER ({_trailing_window_sql(rules.year_rows)}) AS rolling_12mo_avg,
                     avg(observation_value) OVER ({_trailing_window_sql(rules.short_rows)}) AS rolling_3mo_avg
              FROM {{source}})"""


def _recession_sql(rules: Rules) -> str:
    gap = "unrate_3mo_avg - unrate_12mo_min"
    return f"""
        SELECT *,
               {formulas.round_two_decimals(gap)} AS sahm_rule_value,
               {formulas.signal(gap, rules)} AS recession_signal,
               {formulas.regime(gap, rules)} AS economic_regime
        FROM (SELECT observation_date, current_value AS unrate, rolling_3mo_avg AS unrate_3mo_avg,
                     min(current_value) OVER ({_trailing_window_sql(rules.year_rows)}) AS unrate_12mo_min
              FROM {{source}}
              WHERE series_id = {formulas.quote_literal(rules.focus_series)})"""


STAGING = View(
    "staging_observations", "staging", FACT_KEY, "observation_value", _staging_sql
)
CHANGES = View("yoy_changes", "intermediate", FACT_KEY, "current_value", _changes_sql)
RECESSION = View(
    "recession_indicator",
    "intermediate",
    ("observation_date",),
    "unrate",
    _recession_sql,
)
DASHBOARD = Model("economic_dashboard", "mart", FACT_KEY, "series_name")

# In dependency order: each model comes after those it reads.
VIEWS = (STAGING, CHANGES, RECESSION)
MODELS = (*VIEWS, DASHBOARD)

DASHBOARD_TABLE = Table(
    DASHBOARD.name,
    "series_id string, series_name string, frequency string, units string, source string, observation_date date, "
    "current_value double, value_1yr_ago double, value_1mo_ago double, yoy_change_pct decimal(18,2), "
    "mom_change_pct decimal(18,2), rolling_12mo_avg double, rolling_3mo_avg double, obs_year int, obs_month int, "
    "obs_quarter int, sahm_rule_value decimal(18,2), recession_signal boolean, economic_regime string, "
    "trend_direction string, value_status string",
    FACT_KEY,
    BY_DECADE,
)


def dashboard_sql(rules: Rules) -> str:
    """Return the view SQL equivalent of `build_dashboard_rows`, over `{changes}`, `{dim}` and `{recession}`."""
    return f"""
        SELECT {", ".join(DASHBOARD_TABLE.columns)}
        FROM (SELECT *, {formulas.trend_direction("mom_change_pct")} AS trend_direction,
                     {formulas.value_status("current_value", "rolling_12mo_avg", rules)} AS value_status
              FROM {{changes}})
        LEFT JOIN {{dim}} USING (series_id)
        LEFT JOIN (SELECT *, {formulas.quote_literal(rules.focus_series)} AS series_id FROM {{recession}})
            USING (series_id, observation_date)"""


def build_dashboard_rows(
    changes: DataFrame,
    dim: DataFrame,
    recession: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep_order: bool = False,
) -> DataFrame:
    """Enrich `yoy_changes` rows with metadata, trend and status, plus the regime for the focus series.

    Series without metadata are kept, and duplicate metadata entries produce duplicate rows. The metadata
    join reuses the windows' partitioning by series, so the observations are shuffled only once.
    """
    enriched, regimes = run_concurrently(
        changes.sparkSession,
        lambda: skew_safe_left_join(changes, dim, "series_id", keep_order=keep_order),
        lambda: broadcast_if_small(
            recession.withColumn("series_id", lit(rules.focus_series))
        ),
    )
    labels = {
        "trend_direction": metrics.trend_direction("mom_change_pct"),
        "value_status": metrics.value_status(
            "current_value", "rolling_12mo_avg", rules
        ),
    }
    return (
        enriched.join(regimes, list(FACT_KEY), "left")
        .withColumns(labels)
        .select(DASHBOARD_TABLE.columns)
    )


def whole_dashboard(
    staging: DataFrame,
    changes: DataFrame,
    recession: DataFrame,
    dim: DataFrame,
    rules: Rules = DEFAULT_RULES,
    long_rows: int = LONG_SERIES_ROWS,
) -> DataFrame:
    """Run `build_dashboard_rows` for all series, splitting those with more than `long_rows` rows across tasks."""
    dashboard, long_series = run_concurrently(
        staging.sparkSession,
        lambda: build_dashboard_rows(changes, dim, recession, rules, keep_order=True),
        lambda: find_hot_keys(staging, "series_id", long_rows),
    )
    if not long_series:
        return dashboard
    is_long = col("series_id").isin(long_series)
    long_series_changes = apply_by_decade(
        staging.filter(is_long),
        lambda chunks: CHANGES.over(chunks, rules),
        rules.year_rows,
    )
    return dashboard.filter(~is_long).unionByName(
        build_dashboard_rows(long_series_changes, dim.filter(is_long), recession, rules)
    )


def staging_observations(fact: DataFrame) -> DataFrame:
    """Return non-null observations that passed quality checks, with calendar fields."""
    return STAGING.over(fact)


def yoy_changes(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute lagged values, percentage changes and rolling means. A year defaults to 12 rows at any frequency."""
    return CHANGES.over(staging_observations(fact), rules)


def recession_indicator(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the focus series' Sahm rule value, signal and regime. Thresholds apply to the unrounded value."""
    return RECESSION.over(yoy_changes(fact, rules), rules)


def economic_dashboard(
    fact: DataFrame, dim: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the wide table of changes, metadata, trend and status for all series, plus the focus series' regime."""
    staging = staging_observations(fact)
    changes = CHANGES.over(staging, rules)
    return whole_dashboard(staging, changes, RECESSION.over(changes, rules), dim, rules)
