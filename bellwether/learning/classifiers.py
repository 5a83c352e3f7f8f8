"""Classifiers that train on manually labelled historical data and score later rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    least,
    log10,
    log1p,
    try_divide,
)

from bellwether.learning.linear import clip, fit_probability
from bellwether.operators.metadata import filter_by_series, with_downturn_flag
from bellwether.operators.series import (
    ordered_series_window,
    passed_rows,
    series_window,
    with_recession_gap,
)
from bellwether.rules import FAILED, PASSED
from bellwether.schemas import FACT_KEY

SCORE_FROM = date(2020, 1, 1)

_RISE_SPANS = (1, 2, 3, 6, 12)


def _fit_and_score(
    examples: DataFrame, features: list[str], label: str, score_from: date
) -> DataFrame:
    is_training = col("observation_date") < score_from
    probability = fit_probability(examples.filter(is_training), features, col(label))
    return examples.filter(~is_training).select(
        *FACT_KEY, label, probability.alias("probability")
    )


def downturn_probabilities(
    fact: DataFrame, labels: DataFrame, score_from: date = SCORE_FROM
) -> DataFrame:
    """Estimate the probability of being in a downturn, using only the recession gap and lagged differences.

    No feature uses future data. Each is clipped, so that a misplaced decimal point can't dominate the fit.
    """

    def clipped_diff(lag: int) -> Column:
        return clip(
            col("value") - F.lag("value", lag).over(ordered_series_window()), lag**0.5
        )

    features = {f"rise_{lag}": clipped_diff(lag) for lag in _RISE_SPANS} | {
        "gap_size": clip(col("gap"), 3.0)
    }
    examples = with_recession_gap(
        with_downturn_flag(filter_by_series(passed_rows(fact), labels), labels)
    )
    return _fit_and_score(
        examples.withColumns(features), list(features), "in_downturn", score_from
    )


def _neighbour_value(lag: int) -> Column:
    """Return the value `lag` rows back, or ahead if `lag` is negative.

    At series boundaries, fall back to a more distant row on the opposite side, then to the row's own value.
    """
    fallback_lag = -lag - (2 if lag > 0 else -2)
    return coalesce(
        *[
            F.lag("value", offset).over(ordered_series_window())
            for offset in (lag, fallback_lag)
        ],
        "value",
    )


def fault_probabilities(fact: DataFrame, score_from: date = SCORE_FROM) -> DataFrame:
    """Estimate the probability that an analyst would flag a value FAILED, based on its deviation from its neighbours.

    Neighbours are selected regardless of their flags, so a label never leaks into another row's score.
    """
    value = col("value")
    baseline = col("usual")
    typical_step = col("usual_step")
    neighbours = {
        "before": _neighbour_value(1),
        "after": _neighbour_value(-1),
        "earlier": _neighbour_value(2),
        "later": _neighbour_value(-2),
    }
    median = (
        sum(map(col, neighbours)) - greatest(*neighbours) - least(*neighbours)
    ) / 2
    min_distance = least(*[F.abs(value - col(name)) for name in neighbours])
    abs_log_ratio = F.abs(
        log10(
            try_divide(
                F.abs(value) + typical_step / 100, F.abs(baseline) + typical_step / 100
            )
        )
    )
    features = {
        "decades_off": clip(abs_log_ratio, 2.0),
        "near_one_decade": clip(exp(-F.pow((abs_log_ratio - 1) / 0.2, 2)), 1.0),
        "steps_off": clip(
            log1p(try_divide(F.abs(value - baseline), typical_step)), 6.0
        ),
        "spike": clip(log1p(try_divide(min_distance, typical_step)), 6.0),
    }
    examples = (
        fact.filter(value.isNotNull())
        .withColumns(neighbours)
        .withColumn("usual", median)
        .withColumn(
            "usual_step",
            expm1(avg(log1p(F.abs(value - col("before")))).over(series_window())),
        )
        .filter(col("quality_flag").isin(PASSED, FAILED))
        .withColumns(features | {"is_failed": col("quality_flag") == FAILED})
    )
    return _fit_and_score(examples, list(features), "is_failed", score_from)
