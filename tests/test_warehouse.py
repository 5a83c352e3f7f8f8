"""Test that warehouse writes are atomic and rewrite only the affected partitions."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, raise_error

from bellwether.session import WRITERS_PER_FOLDER, run_concurrently
from bellwether.sources.landing import FILE_SCHEMA, LandingTable
from bellwether.sources.stored import create_warehouse
from bellwether.sources.warehouse import (
    ConcurrentWriteError,
    Table,
    Warehouse,
    compute_bucket_count,
)
from tests.helpers import changed_partitions, make_df, to_sorted_rows, setting

SCHEMA = "series_id string, year int, value int"
YEARLY_TABLE = Table("yearly", SCHEMA, ("series_id", "year"), "year")
UNBUCKETED_TABLE = Table("other", SCHEMA, ("series_id",), bucketed=False)


def rows(spark, *values):
    return make_df(spark, values, SCHEMA)


def test_staged_changes_become_visible_atomically_on_commit(spark, warehouse):
    transaction = warehouse.begin()
    transaction.replace(YEARLY_TABLE, rows(spark, ("A", 2020, 1)))
    transaction.append(UNBUCKETED_TABLE, rows(spark, ("B", 2020, 2)))
    transaction.progress["step"] = 1
    assert (
        to_sorted_rows(warehouse.read(YEARLY_TABLE)),
        to_sorted_rows(warehouse.read(UNBUCKETED_TABLE)),
    ) == ([], [])

    transaction.commit()
    reopened = Warehouse(spark, warehouse.root.path).snapshot()
    assert (
        to_sorted_rows(reopened.read(YEARLY_TABLE)),
        to_sorted_rows(reopened.read(UNBUCKETED_TABLE)),
    ) == ([("A", 2020, 1)], [("B", 2020, 2)])
    assert (reopened.progress, reopened.series_buckets) == ({"step": 1}, 2)


def test_failed_write_leaves_existing_table_readable(spark, warehouse):
    warehouse.replace(YEARLY_TABLE, rows(spark, ("A", 2020, 1)))
    with pytest.raises(PySparkException, match="lost disk"):
        warehouse.replace(
            YEARLY_TABLE,
            warehouse.read(YEARLY_TABLE).withColumn(
                "value", raise_error("lost disk").cast("int")
            ),
        )
    assert to_sorted_rows(warehouse.read(YEARLY_TABLE)) == [("A", 2020, 1)]


def test_merge_preserves_unaffected_partitions_and_open_snapshots(spark, warehouse):
    warehouse.replace(YEARLY_TABLE, rows(spark, ("A", 2020, 1), ("A", 2021, 2)))
    before = warehouse.snapshot()
    transaction = warehouse.begin()
    changes = rows(spark, ("A", 2021, 3), ("A", 2022, 4))
    transaction.merge(YEARLY_TABLE, changes, lambda existing, updates: updates)
    transaction.commit()

    after = warehouse.snapshot()
    assert to_sorted_rows(after.read(YEARLY_TABLE)) == [
        ("A", 2020, 1),
        ("A", 2021, 3),
        ("A", 2022, 4),
    ]
    assert [name[:4] for name in changed_partitions(before, after, YEARLY_TABLE)] == [
        "2021",
        "2022",
    ]
    assert to_sorted_rows(before.read(YEARLY_TABLE)) == [("A", 2020, 1), ("A", 2021, 2)]


def test_exactly_one_concurrent_transaction_commits(spark, warehouse):
    def try_commit(transaction) -> bool:
        try:
            transaction.commit()
        except ConcurrentWriteError:
            return False
        return True

    transactions = [warehouse.begin() for _ in range(12)]
    for i, transaction in enumerate(transactions):
        transaction.progress["winner"] = i
    outcomes = run_concurrently(
        spark, *[partial(try_commit, transaction) for transaction in transactions]
    )
    assert outcomes.count(True) == 1 and warehouse.snapshot().progress == {
        "winner": outcomes.index(True)
    }


def test_latest_patch_replaces_or_deletes_all_rows_for_key(spark, warehouse):
    warehouse.replace(
        YEARLY_TABLE,
        rows(spark, ("A", 2020, 1), ("A", 2020, 1), ("B", 2020, 2), ("C", 2021, 3)),
    )
    first_patch = [("A", 2020, 4), ("B", 2020, None), ("D", 2022, 5)]
    for patch_rows in (
        first_patch,
        [("A", 2020, 6), ("A", 2020, 7), ("D", 2022, None)],
    ):
        transaction = warehouse.begin()
        transaction.patch(
            YEARLY_TABLE,
            rows(spark, *patch_rows).withColumn("is_deleted", isnull("value")),
        )
        transaction.commit()
    expected = [("A", 2020, 6), ("A", 2020, 7), ("C", 2021, 3)]
    assert to_sorted_rows(warehouse.read(YEARLY_TABLE)) == expected
    warehouse.compact(YEARLY_TABLE)
    assert (
        to_sorted_rows(warehouse.snapshot().read_base(YEARLY_TABLE)),
        to_sorted_rows(warehouse.read(YEARLY_TABLE.patches)),
    ) == (expected, [])


def test_compaction_preserves_rows_and_old_files(spark, warehouse):
    for value in range(3):
        transaction = warehouse.begin()
        transaction.append(UNBUCKETED_TABLE, rows(spark, ("A", 2020, value)))
        transaction.commit()

    warehouse.compact(UNBUCKETED_TABLE)
    assert to_sorted_rows(warehouse.read(UNBUCKETED_TABLE)) == [
        ("A", 2020, value) for value in range(3)
    ]
    assert len(warehouse.read(UNBUCKETED_TABLE).inputFiles()) == 1
    assert (
        len(list(Path(warehouse.root.plain_path, UNBUCKETED_TABLE.name).iterdir())) == 4
    )


@pytest.mark.parametrize(
    ("tasks", "files_per_bucket"), [(8, 8 // 4), (31, WRITERS_PER_FOLDER)]
)
def test_partitioning_by_series_limits_files_per_bucket(
    spark, tmp_path, tasks, files_per_bucket
):
    warehouse = Warehouse(spark, str(tmp_path), series_buckets=4)
    df = rows(spark, *[(f"S{i}", 2020, i) for i in range(400)])
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(tasks)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        warehouse.begin().replace(
            YEARLY_TABLE, df.repartition("series_id"), shuffled=True
        )
    file_counts = Counter(path.parent for path in Path(tmp_path).rglob("*.parquet"))
    assert len(file_counts) == 4 and all(
        1 < count <= files_per_bucket for count in file_counts.values()
    )


def test_bucket_count_scales_with_table_size():
    assert [
        compute_bucket_count(size) for size in (0, 10**9, 10**12, 10**14)
    ] == [1, 1, 16, 1024]


def test_create_warehouse_fails_if_warehouse_exists(spark, warehouse, tiny_dir):
    warehouse.replace(UNBUCKETED_TABLE, rows(spark))
    with pytest.raises(FileExistsError):
        create_warehouse(spark, warehouse.root.path, tiny_dir)


def test_reading_patched_table_does_not_shuffle_rows_outside_patch_range(
    spark, warehouse
):
    base_rows = [
        (series_id, year, 0)
        for series_id in ("A", "B", None)
        for year in (2018, 2019, 2020, 2021, None)
    ]
    patch_rows = [("A", 2019, 1), ("A", 2021, 1), ("B", None, 1), (None, 2020, 1)]
    warehouse.replace(YEARLY_TABLE, rows(spark, *base_rows))
    transaction = warehouse.begin()
    transaction.patch(YEARLY_TABLE, rows(spark, *patch_rows))
    transaction.commit()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        patched_df = warehouse.read(YEARLY_TABLE)
        plan = patched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning(series_id"),
        plan.count("SortMergeJoin"),
    ) == (1, 0)
    assert Counter(to_sorted_rows(patched_df)) == Counter(
        base_rows + patch_rows
    ) - Counter([("A", 2019, 0), ("A", 2021, 0)])


def test_single_partition_landing_scan_is_repartitioned_across_all_cores(spark):
    files_df = make_df(
        spark, [(f"raw/2025/07/01/S{i}.json", "{}") for i in range(50)], FILE_SCHEMA
    ).coalesce(1)
    daily_df = LandingTable(files_df).read_versions([date(2025, 7, 1)])
    assert (
        daily_df.count() == 50
        and daily_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    )
