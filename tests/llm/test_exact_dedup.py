from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellwether.llm import exact_dedup, golomb
from bellwether.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.helpers import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    null_first,
    generate_text,
    collect_records,
)

LONG_TEXT = generate_text("long", 40_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (20, LONG_TEXT),
    (21, LONG_TEXT),
    (22, LONG_TEXT + " "),
    (23, "one "),
]
ROWS += [(100 + n, "flood" if n % 3 == 0 else f"text {n % 700}") for n in range(900)]


def assert_deduplicated(result: list[dict]) -> None:
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(ROWS)
    for row in result:
        ids = [doc_id for doc_id, text in ROWS if (text or "") == (row["text"] or "")]
        assert (row["keep_id"], row["group_size"]) == (
            max(ids, key=null_first),
            len(ids),
        )
        assert row["doc_id"] == row["keep_id"] or not row["kept"]
    assert sorted(row["text"] or "" for row in result if row["kept"]) == sorted(
        {text or "" for _, text in ROWS}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**62)).map(sorted))
def test_golomb_codes_round_trip(values):
    assert (
        golomb.decode(golomb.encode(np.array(values, np.int64)), len(values)).tolist()
        == values
    )


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.7


# Negative `spare_bits` forces fingerprint collisions, so most distinct texts need a byte comparison.
@pytest.mark.parametrize("spare_bits", [10, -6])
def test_duplicate_groups_match_grouping_by_text(spark, spare_bits):
    assert_deduplicated(
        collect_records(
            mark_exact_duplicates(create_documents_df(spark, ROWS), spare_bits)
        )
    )


def test_distributes_bitmaps_when_tasks_cannot_access_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_ARROW_SCHEMES", {})
    assert_deduplicated(
        collect_records(mark_exact_duplicates(create_documents_df(spark, ROWS)))
    )


def test_preserves_all_rows_when_input_partitioning_changes(spark, tmp_path):
    create_documents_df(spark, ROWS, partitions=6).write.parquet(str(tmp_path / "docs"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        marked_df = mark_exact_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    with setting(spark, "spark.sql.files.openCostInBytes", "0"):
        assert_deduplicated(collect_records(marked_df))


def test_drops_duplicates_and_materializes_only_candidates(spark):
    deduplicated_df = drop_exact_duplicates(
        create_documents_df(spark, [(n, f"text {n % 990}") for n in range(1000)])
    )
    assert sorted(row["doc_id"] for row in collect_records(deduplicated_df)) == list(
        range(10, 1000)
    )
    assert 20 <= spark.read.parquet(*deduplicated_df.inputFiles()).count() < 30
