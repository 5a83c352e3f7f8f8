from collections import Counter

import pyarrow.parquet as pq
import pytest

from bellwether.llm.sharding import assign_shards, write_shards
from tests.helpers import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    null_first,
    collect_records,
)

ROWS = [(7 * n - 300, "é" * (n * n % 400)) for n in range(500)]


@pytest.mark.parametrize("ranges", ["1", "13"])
def test_shard_assignments_match_global_cumulative_sum(spark, ranges):
    sizes = [len(text.encode()) + 1 for _, text in ROWS]
    expected = {}
    next_slot = Counter()
    cumulative_size = 0
    for (doc_id, _), size in zip(ROWS, sizes):
        shard = (2 * cumulative_size + size) * 5 // (2 * sum(sizes))
        expected[doc_id] = (size, shard, next_slot[shard])
        next_slot[shard] += 1
        cumulative_size += size
    with setting(spark, "spark.sql.shuffle.partitions", ranges):
        result = collect_records(assign_shards(create_documents_df(spark, ROWS), 5))
    assert {
        row["doc_id"]: (row["size"], row["shard"], row["slot"]) for row in result
    } == expected


def test_hot_key_is_spread_across_partitions_preserving_order(spark):
    rows = [
        *ROWS,
        *EDGE_CASE_ROWS,
        *((40, f"text {n}") for n in range(1000)),
        (41, "long " * 5000),
    ]
    sharded_df = assign_shards(create_documents_df(spark, rows), 8)
    result = collect_records(sharded_df.selectExpr("*", "spark_partition_id() AS task"))
    result.sort(key=lambda row: (row["shard"], row["slot"]))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert [row["doc_id"] for row in result] == sorted(
        (doc_id for doc_id, _ in rows), key=null_first
    )
    assert max(Counter(row["task"] for row in result).values()) < 500
    for shard in range(8):
        shard_rows = [row for row in result if row["shard"] == shard]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            abs(
                sum(row["size"] for row in shard_rows)
                - sum(row["size"] for row in result) / 8
            )
            <= 25_001
        )


def test_shard_files_sorted_by_path_preserve_row_order(spark, tmp_path):
    assert write_shards(
        create_documents_df(spark, ROWS), 3, str(tmp_path / "shards")
    ).count() == len(ROWS)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        (row["doc_id"], row["text"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ] == ROWS
