"""Indicator and data quality metrics. Input columns are passed by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bround,
    coalesce,
    col,
    expr,
    least,
    lit,
    size,
    try_divide,
    when,
)

from bellwether.functions import formulas
from bellwether.rules import DEFAULT_RULES, PASSED, QUALITY_THRESHOLD, WARNING, Rules


def is_passed() -> Column:
    """Check whether a stored observation has a value and passed the quality checks."""
    return expr(formulas.IS_PASSED)


def two_decimals(number: str) -> Column:
    """Round `number` to decimal(18,2), with ties away from zero. Overflow returns null."""
    return expr(formulas.round_two_decimals(number))


def pct_change(value: str, base: str) -> Column:
    """Return the percentage change from `base` to two decimals, or null if the base is null or zero."""
    return expr(formulas.pct_change(value, base))


def signal(gap: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the unrounded gap reaches the recession threshold."""
    return expr(formulas.signal(gap, rules))


def regime(gap: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the most severe regime whose threshold the unrounded gap reaches."""
    return expr(formulas.regime(gap, rules))


def gap_from_array(values: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Compute the recession gap from an array of a series' last `year_rows` values or fewer, oldest first."""
    count = least(size(values), lit(rules.short_rows))
    total = aggregate(
        F.slice(values, -count, count), lit(0.0), lambda acc, value: acc + value
    )
    return total / count - array_min(values)


def trend_direction(change: str) -> Column:
    """Classify a rounded change as UP, DOWN or FLAT. Zero and null are both FLAT."""
    return expr(formulas.trend_direction(change))


def value_status(value: str, mean: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a value as above, below or within the band around its rolling mean."""
    return expr(formulas.value_status(value, mean, rules))


def quality_score(passed: str, total: str) -> Column:
    """Return a delivery's percentage of usable rows, rounded half-even to two decimals, or 0 if it is empty."""
    return coalesce(bround(try_divide(passed, total) * 100, 2), lit(0.0))


def quality_status(score: str) -> Column:
    """Return `PASSED` if the rounded score meets the quality threshold, otherwise `WARNING`."""
    return when(col(score) >= QUALITY_THRESHOLD, PASSED).otherwise(WARNING)
