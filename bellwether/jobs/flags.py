"""Set quality flags in the stored fact table. Loads preserve existing flags, so only these jobs update them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    lag,
    lead,
    lit,
    log10,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
)

from bellwether.operators.series import ordered_series_window, passed_rows
from bellwether.rules import REVIEW
from bellwether.schemas import FACT_KEY
from bellwether.session import broadcast_if_small, checkpoint
from bellwether.sources.stored import FACT, with_patch_metadata
from bellwether.sources.warehouse import Warehouse


def find_decimal_errors(
    fact: DataFrame, tolerance: float = 0.2, window_radius: int = 3
) -> DataFrame:
    """Find passed values that would match their neighbours, within `tolerance`, after shifting the decimal point.

    The shift is estimated from a rolling median over up to `window_radius` rows on either side, and the corrected
    value must match most rows in that window. This stops nearby errors from masking each other and excludes lasting
    level shifts. A series' first and last values have one-sided windows, so they need `window_radius` matching rows.

    `shift` is the number of decimal places by which the value is too large, and `likely_value` is the corrected value.
    """
    value = col("value")
    window_values = col("around")
    likely_value = col("likely_value")
    window_columns = {
        "around": collect_list(value).over(
            ordered_series_window().rowsBetween(-window_radius, window_radius)
        ),
        "is_inner": lag(value).over(ordered_series_window()).isNotNull()
        & lead(value).over(ordered_series_window()).isNotNull(),
    }
    median = get(sort_array(window_values), floor(size(window_values) / 2).cast("int"))
    match_count = size(
        F.filter(
            window_values, lambda x: F.abs(likely_value - x) <= tolerance * F.abs(x)
        )
    )
    return (
        passed_rows(fact)
        .withColumns(window_columns)
        .withColumn("shift", rint(log10(try_divide(value, median))).try_cast("int"))
        .withColumn("likely_value", try_divide(value, F.pow(10, "shift")))
        .filter(
            (col("shift") != 0)
            & (2 * match_count > size(window_values))
            & (col("is_inner") | (match_count >= window_radius))
        )
        .drop(*window_columns)
    )


def set_quality_flags(warehouse: Warehouse, flags: DataFrame) -> None:
    """Update `quality_flag` by key from `flags`, including null flags. Only changed rows are written."""
    transaction = warehouse.begin()
    new_flags = broadcast_if_small(
        flags.select(*FACT_KEY, col("quality_flag").alias("new_flag"))
    )
    matched = with_patch_metadata(transaction.base.read(FACT)).join(
        new_flags, list(FACT_KEY)
    )
    changed = matched.filter(~col("new_flag").eqNullSafe(col("quality_flag")))
    transaction.patch(FACT, changed.withColumn("quality_flag", col("new_flag")))
    transaction.commit()


def apply_reviews(warehouse: Warehouse, reviews: DataFrame) -> None:
    """Set each observation's flag to its latest decision in `flag_reviews`. Unmatched keys are ignored."""
    latest_flag = F.max(struct("reviewed_ts", "review_id", "quality_flag"))[
        "quality_flag"
    ]
    set_quality_flags(
        warehouse, reviews.groupBy(*FACT_KEY).agg(latest_flag.alias("quality_flag"))
    )


def flag_decimal_errors(warehouse: Warehouse) -> DataFrame:
    """Flag the rows from `find_decimal_errors` as REVIEW to exclude them from the models, and return them."""
    decimal_errors = checkpoint(find_decimal_errors(warehouse.read(FACT)))
    set_quality_flags(warehouse, decimal_errors.withColumn("quality_flag", lit(REVIEW)))
    return decimal_errors
