"""Lead-lag analysis to find leading indicators of the national unemployment rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from bellwether.operators.series import (
    MIN_MONTHLY_CHANGES,
    ordered_series_window,
    monthly_changes,
    passed_rows,
)
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.session import broadcast_if_small

# Two series are treated as collinear when the fraction of unexplained variance is below this.
_COLLINEARITY_TOLERANCE = 1e-6


def _national_changes(changes: DataFrame, rules: Rules) -> DataFrame:
    return changes.filter(col("series_id") == rules.focus_series).withColumnRenamed(
        "change", "national"
    )


def _correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant, where `corr` fails in ANSI mode."""
    return try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))


def lead_lag_correlation(
    fact: DataFrame, max_lead: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Correlate each series' monthly changes with the focus series' changes `lead_months` later."""
    changes = monthly_changes(passed_rows(fact))
    lead = col("lead_months")
    national = (
        _national_changes(changes, rules)
        .withColumn("lead_months", explode(sequence(lit(-max_lead), lit(max_lead))))
        .select((col("month") - lead).alias("month"), lead, "national")
    )
    return (
        changes.join(broadcast_if_small(national), "month")
        .groupBy("series_id", lead)
        .agg(
            count("*").alias("n_pairs"),
            _correlation("change", "national").alias("correlation"),
        )
        .filter(col("n_pairs") >= MIN_MONTHLY_CHANGES)
    )


def granger_tests(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Test whether each series' change predicts the focus series' next change, controlling for its current one.

    This is a one-lag Granger causality test. `f_statistic` has 1 and `n_months` - 3 degrees of freedom, so about 4
    is significant at 5%. It is null for a series that is constant or collinear with the focus series, shifted or not.
    """
    changes = monthly_changes(passed_rows(fact))
    month_window = ordered_series_window("month")
    has_next_month = F.lead("month").over(month_window) == col("month") + 1
    national = (
        _national_changes(changes, rules)
        .select(
            "month",
            "national",
            when(has_next_month, F.lead("national").over(month_window)).alias(
                "outcome"
            ),
        )
        .filter(col("outcome").isNotNull())
    )
    outcome_corr = _correlation("change", "outcome")
    predictor_corr = _correlation("change", "national")
    autocorr = _correlation("national", "outcome")
    unexplained_var = (1 - predictor_corr * predictor_corr) * (1 - autocorr * autocorr)
    partial_corr = when(
        unexplained_var > _COLLINEARITY_TOLERANCE,
        try_divide(outcome_corr - predictor_corr * autocorr, sqrt(unexplained_var)),
    )
    partial_r2 = col("partial_correlation") ** 2
    f_statistic = when(
        1 - partial_r2 > _COLLINEARITY_TOLERANCE,
        try_divide((col("n_months") - 3) * partial_r2, 1 - partial_r2),
    )
    return (
        changes.filter(col("series_id") != rules.focus_series)
        .join(broadcast_if_small(national), "month")
        .groupBy("series_id")
        .agg(count("*").alias("n_months"), partial_corr.alias("partial_correlation"))
        .filter(col("n_months") >= MIN_MONTHLY_CHANGES)
        .withColumn("f_statistic", f_statistic)
    )
