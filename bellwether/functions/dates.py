"""Calendar arithmetic. Dates are in UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    timestamp_micros,
    unix_date,
    unix_micros,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index, counted from the epoch, of the `bucket_micros`-wide bucket containing `timestamp`."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    return timestamp_micros(unix_date(day).cast("long") * MICROS_PER_DAY)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """`instant` in ISO 8601 with microseconds and offset, such as 2025-07-04T06:00:00.734900+00:00."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_DAY))
    time_parts = [
        floor(micros / MICROS_PER_HOUR),
        floor(micros / MICROS_PER_MINUTE) % 60,
        floor(micros / MICROS_PER_SECOND) % 60,
        micros % MICROS_PER_SECOND,
    ]
    return format_string(
        "%sT%02d:%02d:%02d.%06d+00:00", utc_day(timestamp).cast("string"), *time_parts
    )


def month_number(day: Column | str) -> Column:
    """Return the months since year 0, so that consecutive calendar months differ by one."""
    return year(day) * 12 + month(day) - 1


def month_number_of(day: date) -> int:
    return day.year * 12 + day.month - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def quarter_number(day: Column | str) -> Column:
    """Return the quarters since year 0, so that consecutive calendar quarters differ by one."""
    return year(day) * 4 + quarter(day) - 1


def quarter_start(quarter_index: Column) -> Column:
    """Return the first day of the quarter for a `quarter_number` index."""
    return month_start(quarter_index * 3)
