"""Landing area object keys: `raw/yyyy/MM/dd/<series_id>_<yyyy-MM-dd>.json`, with summaries in the same folder."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    substring_index,
    translate,
)

from bellwether.functions.dates import utc_day, format_utc_timestamp
from bellwether.functions.parsing import parse_date

LANDING_PREFIX = "raw"
SUMMARY_MARKER = "pipeline_summary"


def day_prefix(day: date) -> str:
    return f"{LANDING_PREFIX}/{day.isoformat().replace('-', '/')}/"


def _build_key(day: Column, *name_parts: Column) -> Column:
    folder = translate(day.cast("string"), "-", "/")
    return concat(
        lit(f"{LANDING_PREFIX}/"),
        folder,
        lit("/"),
        concat_ws("_", *name_parts),
        lit(".json"),
    )


def payload_key(series_id: Column, day: Column) -> Column:
    """Build one key per series and day, so that landing the series again that day overwrites its payload."""
    return _build_key(day, series_id, day.cast("string"))


def summary_key(run_ts: Column) -> Column:
    """Build a key from the run's start time, so that summaries from the same day don't overwrite each other."""
    ts_suffix = translate(
        substring_index(format_utc_timestamp(run_ts), "+", 1), "T:.", "_"
    )
    return _build_key(utc_day(run_ts), lit(SUMMARY_MARKER), ts_suffix)


def is_summary(key: Column) -> Column:
    return key.contains(SUMMARY_MARKER)


def folder_date(key: Column) -> Column:
    """Extract the date of the day folder containing the key at any depth, or null if there is none."""
    folder = regexp_extract(key, rf"\A{LANDING_PREFIX}/(\d{{4}}/\d\d/\d\d)/", 1)
    return parse_date(translate(folder, "/", "-"))


def is_loadable(key: Column) -> Column:
    """Check whether the file is eligible for loading: it is in a day folder and is not a summary."""
    return ~is_summary(key) & folder_date(key).isNotNull()


def name_series_id(key: Column) -> Column:
    """Extract the file name up to its first underscore, which the quality log uses as the series id."""
    return substring_index(substring_index(key, "/", -1), "_", 1)
