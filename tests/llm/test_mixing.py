from collections import Counter
from fractions import Fraction

import pytest

from bellwether.llm.mixing import (
    MixConfig,
    round_robin_weights,
    mix_documents,
    plan_mix,
    allocate_shard_quotas,
)
from tests.helpers import make_df, setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_records,
    split_words,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
DOC_COUNTS_BY_SOURCE = {
    "Z": 3,
    "a": 200,
    "b": 30,
    "c": 12,
    "d": 40,
    "é": 1,
    "😀": 25,
    None: 9,
}
ROWS = [
    (n, generate_text(f"{source} {n}", 20 + n % 90), source)
    for source, count in DOC_COUNTS_BY_SOURCE.items()
    for n in range(count)
]
ROWS += [(*row, "b") for row in EDGE_CASE_ROWS] + [(900, None, "empty")]


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_quotas_match_sequential_block_allocation(spark):
    targets = {"a": 5300, "b": 2400, "c": 2400, "d": 800, "e": 31, "f": 0, None: 800}
    num_blocks = round(sum(targets.values()) / 10)
    allocated = Counter()
    expected = Counter()
    for shard in range(7):
        for _ in range(num_blocks * shard // 7, num_blocks * (shard + 1) // 7):
            selected_source = max(
                targets,
                key=lambda source: Fraction(targets[source], 2 * allocated[source] + 1),
            )
            allocated[selected_source] += 1
            expected[selected_source, shard] += 1
    targets_df = make_df(spark, targets.items(), "source string, target double")
    quotas = collect_records(
        allocate_shard_quotas(targets_df, MixConfig(shards=7, block_words=10))
    )
    assert (
        Counter({(row["source"], row["shard"]): row["quota"] for row in quotas})
        == expected
    )


def test_plan_meets_source_targets_with_balanced_shards(spark):
    plan = collect_records(
        plan_mix(
            create_documents_df(spark, ROWS, SOURCE_DOCUMENT_SCHEMA),
            round_robin_weights((5, 2, 1)),
        )
    )
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in plan
    ) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in ROWS
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    shard_sizes = Counter()
    for row in plan:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        for draw in row["draws"]:
            shard_sizes[draw["shard"]] += draw["end"] - draw["start"]
    targets = reference_targets(source_sizes)
    assert targets["Z"] == 3 * source_sizes["Z"] and targets["a"] < source_sizes["a"]
    for row in plan:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert all(
        abs(sampled_sizes[source] - target) <= 32 for source, target in targets.items()
    )
    assert (
        len(shard_sizes) == 8
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 3 * 32
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    weights = {"a": 1, "c": 1, None: 0.5, "d": 0}
    config = MixConfig(share=0.25, shards=2, seed=5)
    words_by_doc = {
        (doc_id, source): split_words(text) for doc_id, text, source in ROWS
    }
    planned = Counter(
        (
            row["source"],
            draw["shard"],
            draw["epoch"],
            *words_by_doc[row["doc_id"], row["source"]][draw["start"] : draw["end"]],
        )
        for row in collect_records(
            plan_mix(
                create_documents_df(spark, ROWS, SOURCE_DOCUMENT_SCHEMA),
                weights,
                config,
            )
        )
        for draw in row["draws"]
    )
    assert {entry[0] for entry in planned} == {"a", "c", None}

    def run_mix(seed: int) -> Counter:
        mixed_df = mix_documents(
            create_documents_df(spark, ROWS[::-1], SOURCE_DOCUMENT_SCHEMA, 2),
            weights,
            MixConfig(share=0.25, shards=2, seed=seed),
        )
        return Counter(
            (row["source"], row["shard"], row["epoch"], *split_words(row["text"]))
            for row in collect_records(mixed_df)
        )

    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert run_mix(5) == planned != run_mix(6)
