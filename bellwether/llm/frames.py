"""Pass input columns through an operator, and materialise intermediate results so they survive executor loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline

from bellwether.llm.columns import named_struct
from bellwether.session import materialize_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Nesting the input columns in a struct would be cleaner, but Spark 4.1 fails to prune a struct across a generator.
_INPUT_PREFIX = "given__"


def prefix_input_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Prefix the input column names to avoid collisions, and append `working_cols` unprefixed."""
    return rows.select("*", *working_cols.values()).toDF(
        *(_INPUT_PREFIX + name for name in rows.columns), *working_cols
    )


def input_column(name: str) -> Column:
    """Reference a column renamed by `prefix_input_columns` by its original name."""
    return col(_INPUT_PREFIX + name)


def restore_input_columns(df: DataFrame, *kept: str, **new_cols: Column) -> DataFrame:
    """Return the unprefixed input columns plus `kept` and `new_cols`, which overwrite inputs of the same name."""
    result_cols = {name: col(name) for name in kept} | new_cols
    rows = df.withColumns(
        {_INPUT_PREFIX + name: column for name, column in result_cols.items()}
    )
    rows = rows.drop(
        *(name for name in rows.columns if not name.startswith(_INPUT_PREFIX))
    )
    return rows.toDF(*(name.removeprefix(_INPUT_PREFIX) for name in rows.columns))


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so that Catalyst doesn't inline them into later filters and projections."""
    return df.select("*", inline(array(named_struct(**columns))))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back.

    This truncates the lineage, so Spark can clean up the upstream shuffle files immediately.
    """
    conf = df.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_parquet(df, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous)
