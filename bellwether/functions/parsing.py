"""Parse raw text into dates, timestamps and numbers. Malformed input returns null and never raises.

Spark's casts are too lenient on their own (they accept `2025-03`, `4.2d` and `0x1p3`), so each cast
is guarded by a regex. The patterns do not backtrack, so very long invalid input is cheap to reject.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when

# Sentinels that the provider sends, besides null, when a date has no value.
MISSING_MARKERS = (".", "")

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}T\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)
_NUMBER_PATTERN = (
    r"\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:infinity|inf|nan))\s*+"
)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def looks_like_date(text: Column) -> Column:
    """Check whether `text` has the form yyyy-MM-dd. Only the cast validates that the date exists."""
    return _matches(text, _DATE_PATTERN)


def is_number(text: Column) -> Column:
    """Check whether `text` is a number in decimal or scientific notation, ignoring surrounding whitespace."""
    return _matches(text, _NUMBER_PATTERN)


def is_missing(text: Column) -> Column:
    """Check whether `text` is null or a missing-value marker, as opposed to a malformed value."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def matches_keyword(text: Column, *keywords: str) -> Column:
    """Check whether `text` is one of `keywords`, ignoring ASCII case and surrounding spaces."""
    return _matches(text, f" *+(?i:{'|'.join(map(re.escape, keywords))}) *+")


def normalize_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return the keyword that `text` matches, or null if there is none."""
    return coalesce(
        *[when(matches_keyword(text, keyword), keyword) for keyword in keywords]
    )


def cast_number(text: Column) -> Column:
    """Cast text that passes `is_number` to double. Only a signed NaN fails the cast, hence the NaN fallback."""
    return coalesce(text.try_cast("double"), lit(float("nan")))


def parse_number(text: Column) -> Column:
    return when(is_number(text), cast_number(text))


def parse_date(text: Column) -> Column:
    return when(looks_like_date(text), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(_matches(text, _TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
