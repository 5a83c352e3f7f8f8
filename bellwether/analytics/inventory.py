"""Warehouse data quality reports: coverage, profiling, freshness, gaps, duplicates and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lag,
    lit,
    median,
    sha2,
    sort_array,
    stddev_samp,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from bellwether.functions.dates import month_number, month_start
from bellwether.functions.metrics import is_passed
from bellwether.functions.parsing import normalize_keyword
from bellwether.operators.frequencies import (
    frequency_from_spacing,
    compute_series_spacing,
)
from bellwether.operators.hot_keys import with_group_totals
from bellwether.operators.metadata import filter_by_series, series_with_frequency
from bellwether.operators.series import ordered_series_window, cumulative_window
from bellwether.rules import FREQUENCIES
from bellwether.session import checkpoint


def coverage(catalog_df: DataFrame, dim_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return every series ID in the catalog, dimension or fact table, with its first matching coverage `issue`."""
    combined_df = (
        catalog_df.select("series_id", lit(True).alias("in_catalog"))
        .unionByName(
            dim_df.select("series_id", lit(True).alias("in_dim")),
            allowMissingColumns=True,
        )
        .unionByName(
            fact_df.select("series_id", "captured_date", lit(True).alias("in_fact")),
            allowMissingColumns=True,
        )
    )
    issue = (
        when(col("fact_rows") == 0, "no_data")
        .when(col("dim_rows") == 0, "no_metadata")
        .when(col("dim_rows") > 1, "repeated_metadata")
        .when(~col("is_tracked"), "untracked")
        .otherwise("none")
    )
    return (
        combined_df.filter(col("series_id").isNotNull())
        .groupBy("series_id")
        .agg(
            (count("in_catalog") > 0).alias("is_tracked"),
            count("in_dim").alias("dim_rows"),
            count("in_fact").alias("fact_rows"),
            F.max("captured_date").alias("last_captured_date"),
        )
        .withColumn("issue", issue)
    )


def profile(fact_df: DataFrame) -> DataFrame:
    """Compute row counts per series and summary statistics of its passed rows, including the exact median."""
    passed_value = when(is_passed(), col("value"))
    passed_date = when(is_passed(), col("observation_date"))
    return fact_df.groupBy("series_id").agg(
        count("*").alias("stored_rows"),
        count_if("is_revised").alias("revised_rows"),
        count(passed_value).alias("passed_rows"),
        F.min(passed_date).alias("first_date"),
        F.max(passed_date).alias("last_date"),
        F.min(passed_value).alias("min_value"),
        F.max(passed_value).alias("max_value"),
        avg(passed_value).alias("mean_value"),
        median(passed_value).alias("median_value"),
        stddev_samp(passed_value).alias("stddev_value"),
    )


def freshness(fact_df: DataFrame, stale_after_intervals: int = 3) -> DataFrame:
    """Flag stale series by comparing their lag behind the latest capture date to their median observation interval."""
    latest_capture_date = fact_df.select(F.max("captured_date")).scalar()
    return (
        compute_series_spacing(fact_df)
        .select(
            "series_id",
            "last_date",
            datediff(latest_capture_date, "last_date").alias("days_behind"),
            "usual_step_days",
        )
        .withColumn(
            "is_stale",
            col("days_behind") > stale_after_intervals * col("usual_step_days"),
        )
    )


def frequency_audit(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Compare each series' inferred frequency with its declared one (the lexicographic minimum if several exist)."""
    inferred = col("inferred_frequency")
    declared = col("declared_frequency")
    non_blank_df = dim_df.filter(trim("frequency") != "")
    declared_df = non_blank_df.groupBy("series_id").agg(
        F.min("frequency").alias("declared_frequency"),
        F.max("frequency").alias("also_declared"),
    )
    verdict = (
        when(declared.isNull(), "undeclared")
        .when(declared != col("also_declared"), "conflicting")
        .when(inferred.isNull(), "irregular")
        .when(declared == inferred, "ok")
        .when(normalize_keyword(declared, FREQUENCIES) == inferred, "misspelt")
        .otherwise("wrong")
    )
    return (
        compute_series_spacing(fact_df)
        .withColumn("inferred_frequency", frequency_from_spacing())
        .join(declared_df, "series_id", "left")
        .select(
            "series_id", "usual_step_days", inferred, declared, verdict.alias("verdict")
        )
    )


def monthly_gaps(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Find month ranges with no passed rows in each monthly series, and count the rows staging filtered from each."""
    monthly_df = (
        filter_by_series(fact_df, series_with_frequency(dim_df, "monthly"))
        .groupBy("series_id", month_number("observation_date").alias("month"))
        .agg(
            count("*").alias("stored"), (count_if(is_passed()) > 0).alias("is_present")
        )
    )
    cumulative_dropped = F.sum(
        when(col("is_present"), 0).otherwise(col("stored"))
    ).over(cumulative_window("month"))
    month_window = ordered_series_window("month")
    return (
        monthly_df.withColumn("dropped_so_far", cumulative_dropped)
        .filter("is_present")
        .select(
            "series_id",
            (lag("month").over(month_window) + 1).alias("first"),
            (col("month") - 1).alias("last"),
            (col("dropped_so_far") - lag("dropped_so_far").over(month_window)).alias(
                "filtered_rows"
            ),
        )
        .filter(col("first") <= col("last"))
        .select(
            "series_id",
            month_start(col("first")).alias("first_month"),
            month_start(col("last")).alias("last_month"),
            (col("last") - col("first") + 1).alias("missing_months"),
            "filtered_rows",
        )
    )


def find_duplicate_series(fact_df: DataFrame, min_observations: int = 12) -> DataFrame:
    """Find series with identical dates and values, using the smallest ID in each group as the canonical ID.

    A checksum aggregated map-side rules out almost every series without shuffling its rows.
    Only the remaining candidates have their full histories compared by SHA-256.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal values have the same binary representation.
    observation_cols = ("observation_date", (col("value") + 0.0).alias("value"))
    observations_df = fact_df.filter(col("value").isNotNull()).select(
        "series_id", *observation_cols
    )
    checksums_df = checkpoint(
        observations_df.groupBy("series_id")
        .agg(
            bit_xor(xxhash64("observation_date", "value")).alias("checksum"),
            count("*").alias("size"),
        )
        .filter(col("size") >= min_observations)
    )
    candidates_df = with_group_totals(
        checksums_df, ["checksum", "size"], "series_id", alike=(F.sum, lit(1))
    )
    history = sort_array(collect_list(struct(unix_date("observation_date"), "value")))
    digests_df = checkpoint(
        filter_by_series(observations_df, candidates_df.filter(col("alike") > 1))
        .groupBy("series_id")
        .agg(
            sha2(history.cast("string"), 256).alias("digest"),
            count("*").alias("n_observations"),
        )
    )
    groups_df = with_group_totals(
        digests_df,
        ["digest"],
        "series_id",
        canonical_id=(F.min, "series_id"),
        group_size=(F.sum, lit(1)),
    )
    return groups_df.filter(col("group_size") > 1).select(
        "series_id", "canonical_id", "group_size", "n_observations"
    )


def find_outliers(
    fact_df: DataFrame, baseline_rows: int = 12, z_threshold: float = 5.0
) -> DataFrame:
    """Find rows, of any quality flag, whose absolute z-score against the preceding rows exceeds `z_threshold`."""
    baseline_window = ordered_series_window().rowsBetween(-baseline_rows, -1)
    baseline_cols = {
        "baseline_mean": avg("value").over(baseline_window),
        "baseline_stddev": stddev_samp("value").over(baseline_window),
        "is_full": count("value").over(baseline_window) == baseline_rows,
    }
    z_score = try_divide(col("value") - col("baseline_mean"), "baseline_stddev")
    return (
        fact_df.filter(col("value").isNotNull())
        .select("series_id", "observation_date", "value", "quality_flag")
        .withColumns(baseline_cols)
        .withColumn("z_score", z_score)
        .filter(
            col("is_full")
            & (F.abs("z_score") > z_threshold)
            & (F.round(F.abs("z_score"), 6) > z_threshold)
        )
        .drop("is_full")
    )
