"""End-to-end tests of every query against its reference SQL, on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from bellwether.plain_sql import has_plain_sql, plain_sql
from bellwether.queries import QUERIES, describe_query
from tests.helpers import assert_same_rows, run_sql

# Queries with a column that SQL cannot reproduce, mapped to (reference SQL for the other columns, excluded column).
PARTIAL_SQL_REFERENCES = {
    "daily_load_quality_log": ("quality_log_after_load", "run_ts"),
    "payload_envelope": ("captures_as_payloads", "payload_json"),
    "stream_landing_load": ("fact_after_newest_captures", "is_revised"),
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if has_plain_sql(name) or name in PARTIAL_SQL_REFERENCES
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
CROSS_SERIES_QUERIES = [
    "composite_index",
    "common_factor",
    "series_clusters",
    "quality_flag_classifier",
]
# These queries sum very large values that nearly cancel, so the floating-point result depends on summation order.
ABSOLUTE_TOLERANCES = {
    "seasonal_adjustment": 1e-6,
    "downturn_comparison": 1e-6,
    "model_storage_overrides": 1e-3,
}
QUERIES_REQUIRING_CONTINUOUS_HISTORY = [
    "comovement_groups",
    "approx_correlated_pairs",
    "series_clusters",
]

DOCS = Path(__file__).parents[1] / "docs"
DECLARED_COLUMNS = dict(
    re.findall(r"^- `(\w+)`: `(.*)`$", (DOCS / "columns.md").read_text(), re.MULTILINE)
)


def assert_declared_types(query_name: str, result: pa.Table) -> None:
    assert (
        from_arrow_schema(result.schema).simpleString()
        == StructType.fromDDL(DECLARED_COLUMNS[query_name]).simpleString()
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases in a thread pool, since one small query leaves most cores idle."""

    def run_query(query_name: str, data_dir: str) -> pa.Table:
        return QUERIES[query_name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, folder):
    sql_name, *excluded_columns = PARTIAL_SQL_REFERENCES.get(name, (name,))
    expected = run_sql(request.getfixturevalue(folder), plain_sql(sql_name))
    tolerance = ABSOLUTE_TOLERANCES.get(name, 1e-9)
    assert_declared_types(name, results[name, folder].result())
    assert_same_rows(
        results[name, folder].result().drop_columns(excluded_columns),
        expected,
        tolerance,
    )
    assert expected.num_rows > 0 or folder == "empty_dir"


@pytest.mark.parametrize("folder", ["extreme_dir"])
@pytest.mark.parametrize(
    "name", ["end_to_end_refresh", "upsert_observations", "stream_recession_signal"]
)
def test_jobs_handle_extreme_values_dates_and_ids(extreme_dir, results, name, folder):
    assert_same_rows(
        results[name, folder].result(), run_sql(extreme_dir, plain_sql(name))
    )


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        *product(QUERIES_WITHOUT_SQL, ["small_dir", "odd_dir", "empty_dir"]),
        *product(CROSS_SERIES_QUERIES, ["extreme_dir"]),
    ],
)
def test_estimates_are_finite_on_edge_case_tables(results, name, folder):
    result = results[name, folder].result()
    assert_declared_types(name, result)
    if folder == "small_dir" or (
        folder == "odd_dir" and name not in QUERIES_REQUIRING_CONTINUOUS_HISTORY
    ):
        assert all(column.null_count < result.num_rows for column in result.columns)
    float_columns = [
        column for column in result.columns if pa.types.is_floating(column.type)
    ]
    assert all(
        pc.all(pc.is_finite(column), min_count=0).as_py() for column in float_columns
    )


def test_docs_list_every_query_with_its_description():
    docs_text = (DOCS / "queries.md").read_text()
    assert dict(re.findall(r"\| `(\w+)` \| (.*) \|", docs_text)) == {
        name: describe_query(name) for name in QUERIES
    }
