"""Recession signal analytics: per-series regimes, regime changes over time and backtests against labeled downturns."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from bellwether.functions import metrics
from bellwether.functions.dates import month_start
from bellwether.operators.metadata import (
    deduplicate_downturns,
    unemployment_series,
    filter_by_series,
    with_downturn_flag,
)
from bellwether.operators.series import (
    ordered_series_window,
    last_row_per_month,
    passed_rows,
    cumulative_window,
    series_window,
    with_recession_gap,
)
from bellwether.rules import DEFAULT_RULES, REGIMES, Rules
from bellwether.schemas import FACT_KEY
from bellwether.session import broadcast_if_small


def _with_regime(df: DataFrame, rules: Rules) -> DataFrame:
    return with_recession_gap(df, rules).withColumn(
        "economic_regime", metrics.regime("gap", rules)
    )


def _unemployment_regimes(
    fact_df: DataFrame, dim_df: DataFrame, rules: Rules
) -> DataFrame:
    return _with_regime(
        filter_by_series(passed_rows(fact_df), unemployment_series(dim_df)), rules
    )


def signal_by_series(fact_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the Sahm rule gap, recession signal and regime for every passed row of every series."""
    return _with_regime(passed_rows(fact_df), rules).select(
        *FACT_KEY,
        "value",
        col("short_mean").alias("avg_3"),
        col("year_low").alias("min_12"),
        metrics.two_decimals("gap").alias("sahm_rule_value"),
        metrics.signal("gap", rules).alias("recession_signal"),
        "economic_regime",
    )


def episodes(
    fact_df: DataFrame, dim_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group consecutive rows with the same regime into episodes for each unemployment rate series."""
    regime = col("economic_regime")
    is_episode_start = ~regime.eqNullSafe(lag(regime).over(ordered_series_window()))
    episodes_df = (
        _unemployment_regimes(fact_df, dim_df, rules)
        .withColumn("episode", count_if(is_episode_start).over(cumulative_window()))
        .groupBy("series_id", "episode", regime)
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            count("*").alias("n_rows"),
            F.max("value").alias("peak_value"),
        )
    )
    episode_window = ordered_series_window("episode")
    return episodes_df.select(
        "series_id",
        "start_date",
        "end_date",
        regime,
        lag(regime).over(episode_window).alias("previous_regime"),
        "n_rows",
        "peak_value",
        lead("episode").over(episode_window).isNull().alias("is_current"),
    )


def breadth(
    fact_df: DataFrame, dim_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the unemployment rate series in each regime at each month end."""
    col_names = ("n_signal", "n_elevated", "n_watch", "n_normal")
    regime_counts = [
        count_if(col("economic_regime") == regime).alias(name)
        for regime, name in zip(REGIMES, col_names)
    ]
    return (
        last_row_per_month(_unemployment_regimes(fact_df, dim_df, rules))
        .groupBy(month_start(col("month")).alias("month_start"))
        .agg(count("*").alias("n_series"), *regime_counts)
        .withColumn("signal_share", col("n_signal") / col("n_series"))
    )


def transitions(
    fact_df: DataFrame, dim_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute unemployment rate regime transition counts and probabilities between consecutive month ends."""
    lag_cols = {
        "from_regime": lag("economic_regime").over(ordered_series_window()),
        "follows": lag("month").over(ordered_series_window()) == col("month") - 1,
    }
    return (
        last_row_per_month(_unemployment_regimes(fact_df, dim_df, rules))
        .withColumns(lag_cols)
        .filter("follows")
        .groupBy("from_regime", col("economic_regime").alias("to_regime"))
        .agg(count("*").alias("n_months"))
        .withColumn(
            "probability",
            col("n_months") / F.sum("n_months").over(Window.partitionBy("from_regime")),
        )
    )


def with_national_regime(
    df: DataFrame, fact_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the focus series' regime as of each row's `observation_date`, with its effective date as `regime_date`.

    The regimes are exploded into a lookup table with at most one row per calendar day. That table
    is broadcast, so the as-of join neither sorts nor shuffles `df`.
    """
    national_df = passed_rows(fact_df).filter(col("series_id") == rules.focus_series)
    valid_to = coalesce(
        date_sub(lead("observation_date").over(ordered_series_window()), 1),
        "observation_date",
    )
    daily_regimes_df = (
        _with_regime(national_df, rules)
        .select(
            col("observation_date").alias("regime_date"),
            "economic_regime",
            valid_to.alias("last_day"),
        )
        .select(
            explode(sequence("regime_date", "last_day")).alias("day"),
            "regime_date",
            "economic_regime",
        )
    )
    latest_regime_date = national_df.select(F.max("observation_date")).scalar()
    keyed_df = df.withColumn("day", least("observation_date", latest_regime_date))
    return keyed_df.join(broadcast_if_small(daily_regimes_df), "day", "left").drop(
        "day"
    )


def backtest(
    fact_df: DataFrame, labels_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the signal's confusion matrix, precision and recall per labeled series and regime threshold."""
    scored_df = with_recession_gap(
        with_downturn_flag(
            filter_by_series(passed_rows(fact_df), labels_df), labels_df
        ),
        rules,
    )
    actual = col("in_downturn")
    scale = max(
        -Decimal(str(threshold)).as_tuple().exponent
        for threshold in rules.regime_thresholds
    )

    def build_confusion_matrix(threshold: float) -> Column:
        predicted = col("gap") >= threshold
        return struct(
            lit(Decimal(str(threshold)))
            .cast(f"decimal({scale + 1}, {scale})")
            .alias("threshold"),
            count_if(predicted & actual).alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & actual).alias("false_negatives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
        )

    true_positives = col("true_positives")
    metric_cols = {
        "signal_precision": try_divide(
            true_positives, true_positives + col("false_positives")
        ),
        "signal_recall": try_divide(
            true_positives, true_positives + col("false_negatives")
        ),
    }
    confusion_df = scored_df.groupBy("series_id").agg(
        array(*map(build_confusion_matrix, rules.regime_thresholds)).alias("tallies")
    )
    return confusion_df.select("series_id", inline("tallies")).withColumns(metric_cols)


def detection_lag(
    fact_df: DataFrame, labels_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first signal date within each labeled downturn, if any, and the detection lag in days."""
    signals_df = with_recession_gap(
        filter_by_series(passed_rows(fact_df), labels_df), rules
    ).filter(metrics.signal("gap", rules))
    signals_df = signals_df.select(
        "series_id", col("observation_date").alias("signal_date")
    )
    # In descending date order, the running minimum signal date is the first signal on or after a downturn's start.
    descending_window = series_window().orderBy(
        coalesce("start_date", "signal_date").desc()
    )
    next_signal = col("next_signal")
    is_within_downturn = col("end_date").isNull() | (next_signal <= col("end_date"))
    return (
        deduplicate_downturns(labels_df)
        .unionByName(signals_df, allowMissingColumns=True)
        .withColumn("next_signal", F.min("signal_date").over(descending_window))
        .filter(col("start_date").isNotNull())
        .select(
            "series_id",
            "start_date",
            "end_date",
            when(is_within_downturn, next_signal).alias("first_signal_date"),
        )
        .withColumn("lag_days", datediff("first_signal_date", "start_date"))
    )
