import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from bellwether.llm.near_dedup import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.helpers import make_df, setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DOCUMENT_SCHEMA,
    brute_force_connected_components,
    create_documents_df,
    null_first,
    generate_text,
    collect_records,
    reworded,
    reference_simhash,
    split_words,
)

ORIGINAL_TEXT = generate_text("original", 400)
ROWS = [
    *EDGE_CASE_ROWS,
    (20, "ONE two"),
    (21, "a b c " * 12_000),
    *((100 + n, reworded(ORIGINAL_TEXT, n)) for n in range(60)),
]
ROWS += [(200 + n, generate_text(n % 25, 50)) for n in range(40)]


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    return reference_simhash(
        [
            (xxhash.xxh64_intdigest(shingle, 42), count)
            for shingle, count in Counter(shingles).items()
        ]
    )


@pytest.fixture(scope="module")
def plain_groups() -> list[tuple]:
    rows = sorted(ROWS, key=lambda row: null_first(row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    root_indices = brute_force_connected_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    return [
        (row, fingerprint, root_index, rows[root_index][0])
        for row, fingerprint, root_index in zip(rows, fingerprints, root_indices)
    ]


def test_fingerprints_and_groups_match_brute_force(spark, plain_groups):
    result = collect_records(near_duplicate_groups(create_documents_df(spark, ROWS)))
    actual = Counter(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in result
    )
    assert actual == Counter(
        (row[0], fingerprint, component_id)
        for row, fingerprint, _, component_id in plain_groups
    )
    assert (
        len({entry[1] for entry in plain_groups})
        > len({entry[2] for entry in plain_groups}) + 10
    )


def test_keeps_exactly_one_row_per_group(spark, plain_groups):
    group_by_row = {
        row: (root_index, component_id)
        for row, _, root_index, component_id in plain_groups
    }
    deduplicated = [
        (row["doc_id"], row["text"])
        for row in collect_records(
            drop_near_duplicates(create_documents_df(spark, ROWS))
        )
    ]
    assert Counter((group_by_row[row][0], row[0]) for row in deduplicated) == Counter(
        set(group_by_row.values())
    )


def test_drop_near_duplicates_shuffles_text_once(spark, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        drop_near_duplicates(make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)).explain()
    plan_above_scan, _ = capsys.readouterr().out.split("LocalTableScan", 1)
    assert plan_above_scan.count("Exchange") == 1


@pytest.mark.parametrize(
    "distance, segments, entry_size",
    [(2, 2, None), (2, 2, 12), (5, 3, None), (1, 4, None)],
)
def test_index_finds_all_pairs_within_hamming_distance(
    spark, distance, segments, entry_size
):
    rng = random.Random(distance)
    cluster_centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum({1 << rng.randrange(64) for _ in range(n % 5)}) for n in range(300)
    ] + [1 << 63, 1 << 63 | 1]
    fingerprints = sorted(
        {cluster_centers[n % 7 % 3] ^ mask for n, mask in enumerate(flip_masks)}
    )
    signed_fingerprints = [
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    ]
    nodes_df = make_df(
        spark, enumerate(signed_fingerprints), "node long, fingerprint long"
    )
    edges = {
        tuple(sorted(edge))
        for edge in find_hamming_edges(
            nodes_df, distance, segments, entry_size
        ).collect()
    }
    pairs = combinations(range(len(fingerprints)), 2)
    assert edges and edges == {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    }


def test_identical_rows_across_partitions_are_all_grouped_and_deduplicated(spark):
    duplicates_df = spark.range(40, numPartitions=4).selectExpr(
        "5L AS doc_id", "'The same row in every partition.' AS text"
    )
    assert [
        row["component_id"]
        for row in collect_records(near_duplicate_groups(duplicates_df))
    ] == [5] * 40
    assert collect_records(drop_near_duplicates(duplicates_df)) == collect_records(
        duplicates_df.limit(1)
    )
