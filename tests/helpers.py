"""Helpers for building test tables, running reference SQL and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bellwether.plain_sql import plain_sql
from bellwether.schemas import INPUT_SCHEMAS
from bellwether.sources.warehouse import Snapshot, Table

DEFAULT_TIMESTAMP = datetime(2025, 6, 29, 6, tzinfo=UTC)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def month(index: int, first_year: int = 2020) -> date:
    return date(first_year + index // 12, index % 12 + 1, 1)


def fact_row(
    series_id, day, value, flag="PASSED", revised=False, captured=DEFAULT_TIMESTAMP
) -> tuple:
    return (
        series_id,
        day,
        None if value is None else float(value),
        captured.date(),
        captured,
        revised,
        flag,
    )


def monthly_fact(series_id, values, first_year=2020) -> list[tuple]:
    return [
        fact_row(series_id, month(index, first_year), value)
        for index, value in enumerate(values)
    ]


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, schema))


def make_fact_df(spark, **series) -> DataFrame:
    """Create a fact DataFrame of monthly series starting in 2020, given as `series_id=values`."""
    rows = [
        row
        for series_id, values in series.items()
        for row in monthly_fact(series_id, values)
    ]
    return make_df(spark, rows, "fact_observations")


def collect_column(df: DataFrame, name: str, *order: str) -> list:
    """Collect one column's values, sorted by `order` (default: `observation_date`)."""
    return df.orderBy(*order or ["observation_date"]).toArrow()[name].to_pylist()


def evaluate(spark, expression: Column, schema: str, rows) -> list:
    """Evaluate `expression` for each row and return the results in input order."""
    return (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )


@contextmanager
def setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def changed_partitions(before: Snapshot, after: Snapshot, table: Table) -> list[str]:
    old = before.partitions(table)
    new = after.partitions(table)
    return sorted(name for name in old | new if old.get(name) != new.get(name))


def write_input_tables(folder: Path, **tables) -> str:
    """Write the input tables to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, name: str, *order: str) -> pd.DataFrame:
    """Run a named SQL query and return its sorted result as input for a brute-force reference implementation."""
    return (
        run_sql(data_dir, plain_sql(name))
        .to_pandas()
        .sort_values(list(order), ignore_index=True)
    )


def to_sorted_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(order), ignore_index=True)


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, comparing float columns last so the order is robust to rounding errors."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    sort_indices = non_float_indices + [
        index for index in range(table.num_columns) if index not in non_float_indices
    ]
    return sorted(
        rows, key=lambda row: [_cell_sort_key(row[index]) for index in sort_indices]
    )


def _cell_sort_key(cell) -> tuple:
    return (
        cell is None,
        str(cell) if cell is None or isinstance(cell, list | dict) else cell,
    )


def _cells_equal(left, right, abs_tol: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, Decimal) and isinstance(right, Decimal):
        # Doubles have about 15 significant digits, so very large values may differ in their decimal places.
        return math.isclose(left, right, rel_tol=1e-15)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, abs_tol: float = 1e-9
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            _cells_equal(*cells, abs_tol) for cells in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, name: str, abs_tol: float = 1e-9
) -> None:
    assert_same_rows(actual, run_sql(data_dir, plain_sql(name)), abs_tol)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, counting ties as half."""
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )
