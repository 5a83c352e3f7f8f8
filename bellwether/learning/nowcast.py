"""Nowcast quarterly series from higher-frequency indicators by bridging with factors (Giannone et al., 2008).

The daily, weekly and monthly series are reduced to a few factors of their quarter-on-quarter growth,
and each quarterly series is regressed on those factors. Both steps train on stored history only. The feed
is then replayed day by day: each arrival updates its quarter's factors, which in turn update all the nowcasts.
There are no pairwise comparisons, so the cost is linear in the number of series rather than quadratic.
"""

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    exp,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log,
    max_by,
    median,
    percentile,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from bellwether.functions.dates import (
    month_number_of,
    quarter_number,
    quarter_start,
    utc_day,
)
from bellwether.learning.factors import leading_factors
from bellwether.learning.linear import clip
from bellwether.operators.frequencies import infer_frequencies
from bellwether.operators.metadata import filter_by_series
from bellwether.operators.observations import filter_usable
from bellwether.operators.series import (
    ordered_series_window,
    passed_rows,
    series_window,
)
from bellwether.schemas import FACT_KEY
from bellwether.session import broadcast_if_small, checkpoint, repartition_across_cores
from bellwether.sources.tables import empty_frame

SCHEMA = (
    "series_id string, as_of_date date, quarter_start date, is_current_quarter boolean, last_published date, "
    "last_value double, nowcast double, standard_error double, indicators_reporting bigint, status string"
)

# Quarterly series with fewer growth rates than this fall back to the pooled median drift and deviation.
_MIN_ROWS_FOR_MOMENTS = 8
_CLIP = 3.0
# Prior weight, in quarters, for shrinking each series' factor coefficients towards the pooled coefficients.
_SHRINKAGE = 20.0
# Prior weight, in indicators, for shrinking a quarter's variance towards the historical variance.
_VARIANCE_PRIOR = 10.0
# AR(1) coefficient: the fraction of a series' residual growth that persists into the next quarter.
_PERSISTENCE = 0.2

# Columns needed to convert a series' levels to standardised growth and back.
_MOMENTS = ("series_id", "is_positive", "drift", "deviation")


@dataclass(frozen=True)
class _ReplayWindow:
    """The date range to nowcast, from the latest load to the latest feed arrival."""

    first_day: date
    last_day: date

    @property
    def first_quarter(self) -> int:
        return month_number_of(self.first_day) // 3

    def clamped(self, day: Column | str) -> Column:
        return greatest(day, lit(self.first_day))

    def carried_forward(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Forward-fill each row for every `day` until the next row in its window partition."""
        end_date = coalesce(date_sub(lead("day").over(window), 1), lit(self.last_day))
        return (
            df.withColumn("until", end_date)
            .withColumn("day", explode(sequence("day", "until")))
            .drop("until")
        )


@dataclass(frozen=True)
class _HistoricalFactors:
    """Factors fitted on stored history. `values` has one row per training quarter and a column per key in `strengths`."""

    values: DataFrame
    strengths: dict[str, float]
    quarters: int

    @staticmethod
    def projection(factor_col: str) -> Column:
        return coalesce(F.sum(col("score") * col(factor_col)), lit(0.0))


def _growth(level: Column, prev_level: Column) -> Column:
    return when(col("is_positive"), log(level) - log(prev_level)).otherwise(
        level - prev_level
    )


def _z_score() -> Column:
    standardised = try_divide(col("growth") - col("drift"), "deviation")
    return when(col("growth").isNotNull(), clip(standardised, _CLIP))


def _known_values(
    fact_df: DataFrame, feed_df: DataFrame, replay: _ReplayWindow
) -> DataFrame:
    """Build a daily change log of each observation's value and previous value (`before`), seeded with the stored rows."""
    stored_df = passed_rows(fact_df).withColumn(
        "day", date_sub(lit(replay.first_day), 1)
    )
    # Captures are deduplicated first, so this window has one row per arrival day however often a date is captured.
    window = Window.partitionBy(*FACT_KEY).orderBy("day")
    return (
        filter_usable(feed_df)
        .groupBy(*FACT_KEY, replay.clamped(utc_day("landed_ts")).alias("day"))
        .agg(F.max(struct("captured_ts", "obs_index", "value")).alias("reading"))
        .unionByName(stored_df, allowMissingColumns=True)
        .withColumn("value", coalesce(F.max("reading").over(window)["value"], "value"))
        .withColumn("before", lag("value").over(window))
        .filter(~col("value").eqNullSafe(col("before")))
        .select(
            "series_id",
            quarter_number("observation_date").alias("quarter"),
            "day",
            "value",
            "before",
        )
    )


def _quarter_levels(changes_df: DataFrame) -> DataFrame:
    """Return the running mean `level` per series and quarter for each day it was updated."""
    running_window = Window.partitionBy("series_id", "quarter").orderBy("day")
    level = F.sum("added").over(running_window) / F.sum("new_dates").over(
        running_window
    )
    return (
        changes_df.groupBy("series_id", "quarter", "day")
        .agg(
            F.sum(col("value") - coalesce("before", lit(0.0))).alias("added"),
            count_if(col("before").isNull()).alias("new_dates"),
        )
        .select("series_id", "quarter", "day", level.alias("level"))
    )


def _training_scores(levels_df: DataFrame, replay: _ReplayWindow) -> DataFrame:
    """Return standardised growth for completed quarters in stored history, with each series' `drift` and `deviation`."""
    stats_window = series_window()
    lag_window = ordered_series_window("quarter")
    growth = col("growth")
    is_consecutive = lag("quarter").over(lag_window) == col("quarter") - 1
    # The median and a percentile of absolute deviations are robust to outliers such as misplaced decimal points.
    return (
        levels_df.filter(
            (col("day") < replay.first_day) & (col("quarter") < replay.first_quarter)
        )
        .withColumn("is_positive", F.min("level").over(stats_window) > 0)
        .withColumn(
            "growth",
            when(is_consecutive, _growth(col("level"), lag("level").over(lag_window))),
        )
        .filter(growth.isNotNull())
        .withColumns(
            {
                "drift": median(growth).over(stats_window),
                "quarters": count("*").over(stats_window),
            }
        )
        .withColumn(
            "deviation",
            percentile(F.abs(growth - col("drift")), 0.68).over(stats_window),
        )
        .select(*_MOMENTS, "quarters", "quarter", _z_score().alias("score"))
    )


def _fit_historical_factors(
    indicators_df: DataFrame, n_factors: int
) -> _HistoricalFactors:
    factors = leading_factors(
        indicators_df.select("series_id", col("quarter").alias("period"), "score"),
        n_factors,
    )
    eigenvalues = {
        f"factor_{i}": eigenvalue
        for i, eigenvalue in enumerate(factors.strengths)
        if eigenvalue > 1e-9
    }
    factor_table = pa.table(
        {"quarter": factors.periods} | dict(zip(eigenvalues, factors.directions.T))
    )
    return _HistoricalFactors(
        indicators_df.sparkSession.createDataFrame(factor_table),
        eigenvalues,
        len(factors.periods),
    )


def _loadings(indicators_df: DataFrame, factors: _HistoricalFactors) -> DataFrame:
    """Compute factor loadings: the weight of each indicator's score in each factor."""
    loadings = [
        (factors.projection(name) / eigenvalue).alias(name)
        for name, eigenvalue in factors.strengths.items()
    ]
    return (
        indicators_df.join(factors.values, "quarter")
        .groupBy(*_MOMENTS)
        .agg(count("*").alias("quarters"), *loadings)
    )


def _fit_bridge_equations(
    series_df: DataFrame, scores_df: DataFrame, factors: _HistoricalFactors
) -> DataFrame:
    """Estimate each series' factor coefficients (`on_*`) and residual variance (`unexplained`).

    `scores_df` holds the training scores. Series with too few are flagged `is_pooled` and use the pooled coefficients.
    """

    def sum_squares(name: str) -> Column:
        return coalesce(F.sum(col(name) ** 2), lit(0.0))

    # The factors are orthogonal, so each coefficient can be estimated independently.
    has_min_history = col("quarters") >= _MIN_ROWS_FOR_MOMENTS
    is_positive = col("is_positive")
    train_df = scores_df.filter(has_min_history).join(factors.values, "quarter", "left")
    squared_score = col("score") ** 2
    pooled_aggs = [
        coalesce(try_divide(factors.projection(name), sum_squares(name)), lit(0.0))
        for name in factors.strengths
    ]
    median_aggs = [
        percentile_approx(when(is_positive, col(name)), 0.5)
        for name in ("drift", "deviation")
    ]
    mean_square, drift, deviation, *pooled_coefs = train_df.agg(
        avg(squared_score), *median_aggs, *pooled_aggs
    ).first()
    prior_weight = _SHRINKAGE / max(factors.quarters, 1)

    coefs = []
    residual_sum_squares = F.sum(squared_score)
    for name, prior in zip(factors.strengths, pooled_coefs):
        coef = (factors.projection(name) + prior_weight * prior) / (
            sum_squares(name) + prior_weight
        )
        coefs.append(coef.alias(f"on_{name}"))
        residual_sum_squares += coef * (
            coef * sum_squares(name) - 2 * factors.projection(name)
        )
    residual_variance = greatest(residual_sum_squares / count("*"), lit(0.0))
    fitted_df = train_df.groupBy("series_id").agg(
        residual_variance.alias("unexplained"), *coefs
    )
    # Only percentage growth is comparable across series, so series with non-positive levels keep their own moments.
    use_pooled_moments = col("is_pooled") & is_positive
    pooled_moments = {"drift": drift or 0.0, "deviation": deviation}
    prior = {f"on_{name}": coef for name, coef in zip(factors.strengths, pooled_coefs)}
    return (
        series_df.join(scores_df.select(*_MOMENTS).distinct(), "series_id", "left")
        .join(fitted_df, "series_id", "left")
        .withColumns(
            {
                "is_pooled": isnull("unexplained"),
                "usual_square": lit(mean_square or 1.0),
            }
        )
        .fillna(prior | {"unexplained": mean_square or 1.0, "is_positive": True})
        .withColumns(
            {
                name: when(use_pooled_moments, value).otherwise(col(name))
                for name, value in pooled_moments.items()
            }
        )
    )


def _daily_scores(levels_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return each quarter's `level` and `score` for the days they were updated, joined with `series_df`."""
    # Each level is used twice: for its own quarter's growth and as the base for the next quarter's.
    exploded_quarters = posexplode(array(col("quarter"), col("quarter") + 1)).alias(
        "is_base", "quarter"
    )
    window = Window.partitionBy("series_id", "quarter").orderBy("day")
    level, base = (
        max_by("level", when(col("is_base") == is_base, col("day"))).over(window)
        for is_base in (0, 1)
    )
    return (
        levels_df.select("series_id", "day", "level", exploded_quarters)
        .select("series_id", "quarter", "day", level.alias("level"), base.alias("base"))
        .filter(col("level").isNotNull())
        .join(series_df, "series_id")
        .withColumn("growth", _growth(col("level"), col("base")))
        .withColumn("score", _z_score())
    )


def _daily_factors(
    indicators_df: DataFrame, factor_cols: list[str], replay: _ReplayWindow
) -> DataFrame:
    """Compute each factor per quarter and day from daily indicator scores. Unreported indicators score 0 (average)."""
    lag_window = Window.partitionBy("series_id", "quarter").orderBy("day")
    score = col("score")
    prev_score = lag("score").over(lag_window)
    delta_exprs = {
        "move": coalesce(score, lit(0.0)) - coalesce(prev_score, lit(0.0)),
        "added_square": coalesce(score * score, lit(0.0))
        - coalesce(prev_score * prev_score, lit(0.0)),
        "joined": score.isNotNull().cast("int") - prev_score.isNotNull().cast("int"),
    }
    factor_deltas = [F.sum(col("move") * col(name)).alias(name) for name in factor_cols]
    deltas_df = (
        indicators_df.withColumns(delta_exprs)
        .groupBy("quarter", replay.clamped("day").alias("day"))
        .agg(
            F.sum("joined").alias("indicators_reporting"),
            F.sum("added_square").alias("squares"),
            *factor_deltas,
        )
    )
    running_window = Window.partitionBy("quarter").orderBy("day")
    running_totals = {
        name: F.sum(name).over(running_window)
        for name in ("indicators_reporting", "squares", *factor_cols)
    }
    return replay.carried_forward(deltas_df.withColumns(running_totals), running_window)


def _quarters_since_release(
    targets_df: DataFrame, replay: _ReplayWindow, max_quarters: int
) -> DataFrame:
    """For each series and day, generate one row per quarter from the `last` published quarter to the current one.

    If there is nothing to estimate, return only that day's quarter, with a `reason`.
    """
    window = ordered_series_window("day")
    current_quarter = quarter_number("day")
    last_quarter = col("last.quarter")
    publication_lag = current_quarter - last_quarter
    skip_reason = when(publication_lag < 1, "published").when(
        publication_lag > max_quarters, "discontinued"
    )
    quarters = when(
        skip_reason.isNull(), sequence(last_quarter, current_quarter)
    ).otherwise(array(current_quarter))
    published_df = (
        repartition_across_cores(targets_df, "series_id")
        .withColumns({"changed": col("day"), "day": replay.clamped("day")})
        .groupBy("series_id", "day")
        .agg(F.max(struct("quarter", "changed", "level", "score")).alias("last"))
        .withColumn("last", F.max("last").over(window))
    )
    return replay.carried_forward(published_df, window).select(
        "series_id",
        "day",
        "last",
        skip_reason.alias("reason"),
        explode(quarters).alias("quarter"),
    )


def _project_estimates(quarters_df: DataFrame, factor_cols: list[str]) -> DataFrame:
    """Project each last published value forward using the bridge coefficients and factors in `quarters_df`."""
    last_level = col("last.level")
    is_positive = col("is_positive")
    horizon = col("quarter") - col("last.quarter")
    running_window = Window.partitionBy("series_id", "day").orderBy("quarter")
    fitted_score = sum(
        (col(f"on_{name}") * coalesce(name, lit(0.0)) for name in factor_cols), lit(0.0)
    )
    residual = coalesce(
        col("last.score") - first(fitted_score).over(running_window), lit(0.0)
    )
    score = fitted_score + F.pow(_PERSISTENCE, horizon) * col("residual")
    growth = col("drift") + coalesce("deviation", lit(0.0)) * score

    # Scale up the standard error in quarters where the indicators deviate strongly from their typical growth.
    n_reporting = coalesce("indicators_reporting", lit(0))
    variance_ratio = (
        coalesce("squares", lit(0.0)) / col("usual_square") + _VARIANCE_PRIOR
    ) / (n_reporting + _VARIANCE_PRIOR)
    std_error = col("deviation") * sqrt(col("unexplained") * variance_ratio * horizon)
    return (
        quarters_df.withColumn("residual", residual)
        .filter((horizon > 0) | isnotnull("reason"))
        .withColumn(
            "growth", when(isnull("reason"), F.sum(growth).over(running_window))
        )
        .withColumn(
            "nowcast",
            when(is_positive, last_level * exp("growth")).otherwise(
                last_level + col("growth")
            ),
        )
        .select(
            "series_id",
            col("day").alias("as_of_date"),
            quarter_start(col("quarter")).alias("quarter_start"),
            (col("quarter") == quarter_number("day")).alias("is_current_quarter"),
            quarter_start(col("last.quarter")).alias("last_published"),
            last_level.alias("last_value"),
            "nowcast",
            when(is_positive, std_error * F.abs("nowcast"))
            .otherwise(std_error)
            .alias("standard_error"),
            n_reporting.alias("indicators_reporting"),
            coalesce(
                "reason", when(col("is_pooled"), "pooled"), lit("estimated")
            ).alias("status"),
        )
    )


def nowcasts(
    fact_df: DataFrame,
    feed_df: DataFrame,
    dim_df: DataFrame,
    n_factors: int = 3,
    max_quarters: int = 4,
) -> DataFrame:
    """Nowcast each quarterly series' unpublished quarters as of every day from the latest load onwards.

    Frequency is inferred from the stored dates. The models train on the full stored history, and each day's rows
    use only the captures that had landed by the end of that day. `status` is `estimated`, or `pooled` for a series with
    under two years of history. Other statuses explain a missing nowcast: the quarter is already `published`, the series
    is `discontinued` (more than `max_quarters` behind), or it has `no values`, in which case it gets a single row.
    """
    loads_df = fact_df.select("captured_date")
    arrivals_df = feed_df.select(utc_day("landed_ts").alias("landed_date"))
    date_bounds = (
        F.max("captured_date"),
        greatest(F.max("captured_date"), F.max("landed_date")),
    )
    replay = _ReplayWindow(
        *loads_df.unionByName(arrivals_df, allowMissingColumns=True)
        .agg(*date_bounds)
        .first()
    )
    if replay.first_day is None:
        return empty_frame(fact_df.sparkSession, SCHEMA)

    quarters_back = replay.first_quarter - col("quarter")
    levels_df = checkpoint(_quarter_levels(_known_values(fact_df, feed_df, replay)))
    scores_df = checkpoint(_training_scores(levels_df, replay))
    frequencies_df = checkpoint(infer_frequencies(fact_df, dim_df))
    targets_df = frequencies_df.filter(col("frequency") == "Quarterly").select(
        "series_id"
    )
    high_frequency_df = frequencies_df.filter(
        col("frequency").isin("Daily", "Weekly", "Monthly")
    )
    # Drop indicators with constant growth, as they carry no signal.
    indicators_df = filter_by_series(scores_df, high_frequency_df).filter(
        col("deviation") > 0
    )
    factors = _fit_historical_factors(indicators_df, n_factors)

    # Daily factors are needed only for the quarters that can still be estimated.
    recent_levels_df = levels_df.filter(quarters_back <= max_quarters + 1)
    factor_cols = list(factors.strengths)
    bridges_df = checkpoint(
        _fit_bridge_equations(
            targets_df, filter_by_series(scores_df, targets_df), factors
        )
    )
    daily_factors_df = _daily_factors(
        _daily_scores(recent_levels_df, _loadings(indicators_df, factors)),
        factor_cols,
        replay,
    )
    quarters_df = (
        _quarters_since_release(
            _daily_scores(filter_by_series(levels_df, targets_df), bridges_df),
            replay,
            max_quarters,
        )
        .join(bridges_df, "series_id")
        .join(broadcast_if_small(daily_factors_df), ["quarter", "day"], "left")
    )
    placeholder_exprs = {"as_of_date": lit(replay.last_day), "status": lit("no values")}
    empty_series_df = targets_df.join(levels_df, "series_id", "left_anti").withColumns(
        placeholder_exprs
    )
    return _project_estimates(quarters_df, factor_cols).unionByName(
        empty_series_df, allowMissingColumns=True
    )
