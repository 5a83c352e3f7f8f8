"""Formulas used by catalog views, as Spark SQL expression strings.

Views are stored as SQL, so these cannot be Column objects. `metrics` wraps them for the DataFrame API, which
keeps every formula in one place.
"""

import re

from bellwether.rules import PASSED, REGIMES, Rules

IS_PASSED = f"value IS NOT NULL AND quality_flag = '{PASSED}'"


def quote_literal(text: str) -> str:
    """Quote `text` as a SQL string literal. Braces are escaped too, so they aren't parsed as placeholders."""
    return (
        "'"
        + re.sub(r"['\\{}]", lambda match: f"\\u{ord(match.group()):04X}", text)
        + "'"
    )


def round_two_decimals(number: str) -> str:
    """Round to nine decimals to remove floating-point error, then to two. Ties round away from zero.

    Overflow returns null. Spark casts a double to a decimal via a string, which is slow. Adding half a unit of
    both the second and the ninth decimal and then truncating is equivalent, unless the number is very large or
    so close to the rounding boundary that floating-point error matters; those numbers fall back to the casts.
    """
    low, high = (
        f"bigint(({number}) * 100 + sign({number}) * {offset}D)"
        for offset in (0.50000004, 0.50000006)
    )
    fast_path = f"CAST(CAST({low} AS DECIMAL(15, 0)) * 0.01 AS DECIMAL(18, 2))"
    cast_fallback = f"try_cast(try_cast({number} AS DECIMAL(27, 9)) AS DECIMAL(18, 2))"
    return f"if(if(abs({number}) < 1e4, {low} = {high}, false), {fast_path}, {cast_fallback})"


def pct_change(value: str, base: str) -> str:
    """Return the percentage change from `base` to two decimals, or null if the base is null or zero."""
    return round_two_decimals(f"try_divide({value} - {base}, {base}) * 100")


def signal(gap: str, rules: Rules) -> str:
    """Check whether the unrounded gap reaches the recession threshold."""
    return f"coalesce({gap} >= {rules.signal_threshold}D, false)"


def regime(gap: str, rules: Rules) -> str:
    """Return the most severe regime whose threshold the unrounded gap reaches."""
    when_clauses = (
        f"WHEN {gap} >= {threshold}D THEN '{name}'"
        for threshold, name in zip(rules.regime_thresholds, REGIMES)
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{REGIMES[-1]}' END"


def trend_direction(change: str) -> str:
    """Classify a rounded change as UP, DOWN or FLAT. Zero and null are both FLAT."""
    return f"CASE WHEN {change} > 0 THEN 'UP' WHEN {change} < 0 THEN 'DOWN' ELSE 'FLAT' END"


def value_status(value: str, mean: str, rules: Rules) -> str:
    """Classify a value as above, below or within the band around its rolling mean."""
    above = f"{value} > {mean} * {rules.upper_band}D"
    below = f"{value} < {mean} * {rules.lower_band}D"
    return f"CASE WHEN {above} THEN 'ABOVE_AVERAGE' WHEN {below} THEN 'BELOW_AVERAGE' ELSE 'NORMAL' END"
