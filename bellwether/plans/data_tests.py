"""Unique, not-null and accepted-values tests. Failures are reported as rows and never stop the pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from bellwether.functions.parsing import normalize_keyword
from bellwether.plans.build import Layers
from bellwether.plans.models import MODELS, Model
from bellwether.rules import FAILED, FREQUENCIES, PASSED, REVIEW, WARNING
from bellwether.schemas import CAPTURE_KEY
from bellwether.session import run_concurrently

# The input columns that are expected never to be null.
NOT_NULL_TESTS = {
    "fact_observations": ("value", "is_revised", "quality_flag"),
    "dim_series": ("series_id", "series_name", "frequency", "units", "source"),
    "raw_observations": ("date_text", "value_text"),
}

# The accepted values for each (table, column), matched exactly.
ACCEPTED_VALUES = {
    ("fact_observations", "quality_flag"): (PASSED, FAILED, REVIEW),
    ("dim_series", "frequency"): FREQUENCIES,
    ("quality_run_log", "status"): (PASSED, WARNING),
}


@dataclass(frozen=True)
class ModelTest:
    """A `unique` or `not_null` test on a model. `column_names` is comma-separated for multi-column tests."""

    model: str
    column_names: str
    test_name: str

    def __post_init__(self):
        if self.test_name not in ("unique", "not_null") or self.model not in (
            model.name for model in MODELS
        ):
            raise ValueError(
                f"there is no {self.test_name} test for a model {self.model}"
            )


def _status() -> Column:
    return when(col("failures") == 0, "pass").otherwise("fail").alias("status")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their `n_records` and any extra aggregates. Null keys are ignored."""
    key_counts = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(count("*").alias("n_records"), *extra_aggs)
    )
    return key_counts.filter(col("n_records") > 1)


def find_duplicate_dates(feed: DataFrame) -> DataFrame:
    """Return dates that occur more than once in a capture. An `n_places` of 1 indicates copies of the same row."""
    return find_duplicate_keys(
        feed, (*CAPTURE_KEY, "date_text"), count_distinct("obs_index").alias("n_places")
    )


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the null column's name in `column_name`."""
    null_columns = array_compact(
        array(*[when(col(name).isNull(), name) for name in columns])
    )
    any_null = reduce(or_, (col(name).isNull() for name in columns))
    return df.filter(any_null).withColumn("column_name", explode(null_columns))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `total_rows`, `failures` and `status` for each of `columns`, in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(col(name).isNull()).alias("failures"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*column_stats).alias("tests"))
        .select(inline("tests"))
        .select("*", _status())
    )


def run_not_null_tests(tables: dict[str, DataFrame], failures_path: str) -> DataFrame:
    """Report on `NOT_NULL_TESTS` and write failing rows to `<failures_path>/<table>/column_name=<column>`."""

    def check_table(table_name: str, df: DataFrame) -> DataFrame:
        columns = NOT_NULL_TESTS[table_name]
        find_null_rows(df, columns).write.partitionBy("column_name").parquet(
            f"{failures_path}/{table_name}"
        )
        return count_nulls(df, columns).select(lit(table_name).alias("table_name"), "*")

    spark = next(iter(tables.values())).sparkSession
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(check_table, *table) for table in tables.items()]
        ),
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each `value` of `column` that is not in `accepted`, with its `n_records`. Nulls are ignored.

    `probably_means` is the accepted value it matches when ignoring case and surrounding spaces, if any.
    """
    return (
        df.filter(~col(column).isin(*accepted))
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("n_records"))
        .withColumn("probably_means", normalize_keyword(col("value"), accepted))
    )


def run_accepted_values_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the values that violate `ACCEPTED_VALUES`. An empty result means all tests passed."""
    reports = (
        find_unaccepted_values(tables[table], column, accepted).select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for (table, column), accepted in ACCEPTED_VALUES.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _read_in_small_partitions(layers: Layers, model: Model) -> DataFrame:
    """Read and rebalance a model: a unique test holds all of a task's keys, and a scan task can have millions."""
    return layers.read(model).hint("rebalance", model.key[0])


def _model_report(model: Model, df: DataFrame) -> DataFrame:
    key_counts = df.groupBy(*model.key).agg(
        count("*").alias("rows"), count_if(col(model.required).isNull()).alias("nulls")
    )
    failures = create_map(
        lit("unique"),
        count_if(col("rows") > 1),
        lit("not_null"),
        coalesce(F.sum("nulls"), lit(0)),
    )
    return (
        key_counts.agg(
            coalesce(F.sum("rows"), lit(0)).alias("model_rows"), failures.alias("tests")
        )
        .select("model_rows", explode("tests").alias("test_name", "failures"))
        .select(
            lit(model.name).alias("model"),
            "test_name",
            lit(model.layer).alias("layer"),
            "model_rows",
            "failures",
            _status(),
        )
    )


def run_model_tests(layers: Layers, models: Sequence[Model] = MODELS) -> DataFrame:
    """Test that each built model has a unique key and a non-null required column, in one pass per model."""
    return reduce(
        DataFrame.unionByName,
        (
            _model_report(model, _read_in_small_partitions(layers, model))
            for model in models
        ),
    )


def _declared_report(df: DataFrame, tests: Sequence[ModelTest]) -> DataFrame:
    """Run `tests` in one pass, counting each row once per unique test and once without a key for other metrics."""
    columns_by_test = {test: test.column_names.split(",") for test in tests}
    has_null = {
        test: reduce(or_, map(isnull, names)) for test, names in columns_by_test.items()
    }
    unique_tests = [test for test in tests if test.test_name == "unique"]
    grouping_index = col("place")
    row_count = col("copies")

    keys = [
        when((grouping_index == i) & ~has_null[test], struct(*columns_by_test[test]))
        for i, test in enumerate(unique_tests)
    ]
    null_counts = [
        count_if(has_null[test]).alias(f"nulls_{i}") for i, test in enumerate(tests)
    ]
    key_counts = (
        df.withColumn("place", explode(sequence(lit(-1), lit(len(unique_tests) - 1))))
        .groupBy(grouping_index, *keys)
        .agg(count("*").alias("copies"), *null_counts)
    )

    def sum_if(condition: Column, amount: Column) -> Column:
        return coalesce(F.sum(when(condition, amount)), lit(0))

    def build_result(test_index: int, test: ModelTest) -> Column:
        null_count = col(f"nulls_{test_index}")
        failures = failing_rows = sum_if(grouping_index == -1, null_count)
        if test in unique_tests:
            is_duplicate = (
                (grouping_index == unique_tests.index(test))
                & (null_count == 0)
                & (row_count > 1)
            )
            failures = count_if(is_duplicate)
            failing_rows = sum_if(is_duplicate, row_count)
        return struct(
            *(lit(value).alias(name) for name, value in vars(test).items()),
            sum_if(grouping_index == -1, row_count).alias("model_rows"),
            failures.alias("failures"),
            failing_rows.alias("failing_rows"),
        )

    results = array(*(build_result(i, test) for i, test in enumerate(tests)))
    return (
        key_counts.agg(results.alias("outcomes"))
        .select(inline("outcomes"))
        .select("*", _status())
    )


def run_declared_tests(layers: Layers, tests: Sequence[ModelTest]) -> DataFrame:
    """Run one or more caller-defined tests on the built models, in one pass per model.

    A not-null test counts one failure per row with a null. A unique test ignores those rows and counts one failure
    per duplicated value; `failing_rows` is the number of rows with those values.
    """
    tests_by_model = {
        model: [test for test in dict.fromkeys(tests) if test.model == model.name]
        for model in MODELS
    }
    reports = (
        _declared_report(_read_in_small_partitions(layers, model), model_tests)
        for model, model_tests in tests_by_model.items()
        if model_tests
    )
    return reduce(DataFrame.unionByName, reports)
