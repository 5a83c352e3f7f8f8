import os
import random
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, length

from bellwether.llm import line_dedup
from bellwether.llm.line_dedup import dedup_lines
from bellwether.session import shared_folder
from tests.helpers import evaluate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_connected_components,
    create_documents_df,
    generate_words,
    generate_text,
    collect_records,
    reworded,
)


def edit_distance(left: str, right: str) -> int:
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for char in left:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_removed_lines(rows) -> dict[int, list[int]]:
    locations, normalized_lines = [], []
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            if words := regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()):
                locations.append((doc_id, line_number))
                normalized_lines.append(" ".join(words))
    trigrams = [
        Counter(zip(normalized, normalized[1:], normalized[2:]))
        for normalized in normalized_lines
    ]

    def is_similar(i: int, j: int) -> bool:
        max_length = max(len(normalized_lines[i]), len(normalized_lines[j]))
        # An edit changes at most three character trigrams, so this prefilter saves time with no false negatives.
        is_candidate = (trigrams[i] & trigrams[j]).total() >= max_length - 2 - 3 * (
            max_length // 5
        )
        return (
            is_candidate
            and 5 * edit_distance(normalized_lines[i], normalized_lines[j])
            <= max_length
        )

    removed = {doc_id: [] for doc_id, _ in rows}
    for node, root in enumerate(
        brute_force_connected_components(len(locations), is_similar)
    ):
        if node != root:
            removed[locations[node][0]].append(locations[node][1])
    return removed


def test_tokenize_extracts_runs_of_letters_marks_and_digits(spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices("abé漢\u0301 7٣.,-😀", k=rng.randint(0, 12)))
        for _ in range(1000)
    ]
    actual = evaluate(
        spark,
        line_dedup._tokenize(col("line")),
        "line string",
        [(line,) for line in lines],
    )
    assert actual == [regex.findall(r"[\p{L}\p{M}\p{N}]+", line) for line in lines]


@pytest.mark.parametrize(
    "quick", [line_dedup._edit_bound_by_words, line_dedup._edit_bound_by_bigrams]
)
def test_fast_upper_bounds_never_underestimate_edit_distance(spark, quick):
    rng = random.Random(4)
    pairs = [
        [" ".join(rng.choices(["a", "bb", "ccc"], k=rng.randint(1, 7))) for _ in "ab"]
        for _ in range(1000)
    ]
    bounds = evaluate(spark, quick(col("a"), col("b")), "a string, b string", pairs)
    assert all(
        bound is None or bound >= edit_distance(*pair)
        for bound, pair in zip(bounds, pairs)
    )
    assert bounds.count(None) < 500


def test_dedup_matches_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SLICE_LINES", 8)
    monkeypatch.setattr(line_dedup, "CROWDED_BUCKET_LINES", 40)
    monkeypatch.setattr(line_dedup, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(line_dedup, "CHANCE_LINES_PER_BUCKET", 0.001)
    base_line = generate_text("family", 60, 60)
    shared_prefix = generate_text("pair", 50, 50)
    # Reversing the word order gives a dissimilar line with the same fingerprint.
    reversed_line = " ".join(reversed(base_line.split(" ")))
    rows = [
        (
            n,
            "\n".join(
                [
                    generate_text(n, 12),
                    reworded(base_line, n),
                    "",
                    generate_text(n % 9, 7),
                ]
            ),
        )
        for n in range(150)
    ]
    rows += [
        (
            200 + n,
            f"{reworded(reversed_line, n)}\n{shared_prefix} {generate_words(n, 1)[0]}",
        )
        for n in range(12)
    ]
    expected = brute_force_removed_lines(rows)
    assert sum(1 in expected[n] for n in range(150)) == 149

    texts = dict(rows)
    result = collect_records(dedup_lines(create_documents_df(spark, rows)))
    assert {row["doc_id"]: row["removed_lines"] for row in result} == expected
    for row in result:
        lines = enumerate(texts[row["doc_id"]].split("\n"))
        assert row["text"] == "\n".join(
            line
            for line_number, line in lines
            if line_number not in row["removed_lines"]
        )


def add_typos(line: str, seed, num_typos: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_typos):
        position = rng.randrange(len(line) - 1)
        inserted, num_deleted = rng.choice([("z", 0), ("z", 1), ("", 1)])
        line = line[:position] + inserted + line[position + num_deleted :]
    return line


def test_anchor_upper_bound_is_valid_and_accepts_long_lines_with_reordered_words(spark):
    # The lines and typos are synthetic.
    def perturb(line: str, seed: int) -> str:
        words = line.split(" ")
        return add_typos(
            " ".join(["new", *words[3:6], *words[:3], *words[6:]]), seed, 20
        )

    lines = [generate_text(n, 200, 200) for n in range(8)]
    similar_pairs = [(line, perturb(line, n)) for n, line in enumerate(lines)]
    edge_case_pairs = [
        (lines[0], lines[1]),
        (lines[0], lines[0][:300]),
        ("a", lines[0]),
        ("é😀 " * 400, "😀é " * 390),
    ]
    bound = line_dedup._edit_bound_by_anchors(col("a"), col("b"))
    bounds = evaluate(
        spark, bound, "a string, b string", similar_pairs + edge_case_pairs
    )
    assert all(
        bound >= edit_distance(*pair)
        for bound, pair in zip(bounds, similar_pairs + edge_case_pairs)
    )
    assert all(5 * bound <= len(line) for bound, line in zip(bounds, lines))


def test_prefix_suffix_filter_rejects_partially_overlapping_lines(spark):
    # The lines are synthetic.
    passage = generate_words("passage", 60)
    lines = [
        " ".join([*generate_words(n, n), *passage, *generate_words(-n - 100, 60 - n)])
        for n in range(0, 60, 4)
    ]
    pairs = [(left, right) for left in lines for right in lines]
    max_edits = line_dedup._allowed_edits(length("a"), length("b"), 0.8)
    is_candidate = line_dedup._ends_within_edit_limit(col("a"), col("b"), max_edits)
    assert evaluate(spark, is_candidate, "a string, b string", pairs) == [
        left == right for left, right in pairs
    ]


@pytest.mark.parametrize("likely", [True, False])
@pytest.mark.parametrize("percent", [0, 50, 80, 100])
def test_similarity_fast_paths_match_exact_edit_distance(spark, percent, likely):
    # The lines and typos are synthetic.
    rng = random.Random(6)
    lines = [
        " ".join(rng.choices(["a", "bé", "c😀c"], k=rng.randint(2, 30)))
        for _ in range(300)
    ]
    lines += [generate_text(n, 200, 200) for n in range(10)]
    pairs = [
        (line, add_typos(line, n, rng.randint(0, len(line) // 3)))
        for n, line in enumerate(lines)
    ]
    pairs += zip(lines, lines[1:])
    is_similar = line_dedup._are_similar(col("a"), col("b"), percent / 100, likely)
    actual = evaluate(spark, is_similar, "a string, b string", pairs)
    expected = [
        100 * edit_distance(*pair) <= (100 - percent) * max(map(len, pair))
        for pair in pairs
    ]
    assert list(map(bool, actual)) == expected


def test_recall_is_high_for_small_edits_in_typical_length_lines(spark):
    # The lines and typos are synthetic.
    edits = {
        "exchanged word": reworded,
        "added word": lambda line, seed: line.replace(" ", f" {seed} ", 1),
        "one typo": lambda line, seed: add_typos(line, seed, 1),
        "three typos": lambda line, seed: add_typos(line, seed, 3),
    }
    cases = [
        (edit, num_words)
        for edit in edits
        for num_words in (10, 20, 60)
        for _ in range(100)
    ]
    lines = [
        generate_text(n, num_words, num_words) for n, (_, num_words) in enumerate(cases)
    ]
    rows = [
        (n, f"{line}\n{edits[cases[n][0]](line, n)}") for n, line in enumerate(lines)
    ]
    expected = {
        (row[0], line_number)
        for row in rows
        for line_number in brute_force_removed_lines([row])[row[0]]
    }

    result = collect_records(dedup_lines(create_documents_df(spark, rows)))
    removed = {
        (row["doc_id"], line_number)
        for row in result
        for line_number in row["removed_lines"]
    }
    assert removed <= expected
    removed_counts, expected_counts = (
        Counter(cases[n] for n, _ in locations) for locations in (removed, expected)
    )
    recall = {case: removed_counts[case] / expected_counts[case] for case in cases}
    assert min(recall.values()) >= 0.9, f"{len(removed)} of {len(expected)}: {recall}"


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_text("long", 30_000, 30_000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, "Keep me.\n\n---\nKEEP  me!\n---\nEnd"),
        (21, long_line),
        (22, reworded(long_line, 1)),
        (23, "Again.\n" * 20_000),
    ]
    result = [
        (row["doc_id"], row["text"])
        for row in collect_records(dedup_lines(create_documents_df(spark, rows)))
    ]
    changed_texts = {
        20: "Keep me.\n\n---\n---\nEnd",
        22: "",
        23: "Again.\n",
        2**63 - 1: "",
    }
    assert sorted(result, key=repr) == sorted(
        ((n, changed_texts.get(n, text)) for n, text in rows), key=repr
    )


def list_files(*directories: str) -> set[str]:
    return {
        os.path.join(parent, name)
        for directory in directories
        for parent, _, names in os.walk(directory)
        for name in names
    }


def test_partial_sketches_are_not_written_to_disk(spark):
    shuffle_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    existing_files = list_files(*shuffle_dirs)
    lines_df = line_dedup.distinct_lines(
        create_documents_df(spark, [(n, generate_text(n, 600, 6)) for n in range(100)])
    )
    assert len(lines_df.collect()) == 10_000
    bytes_per_line = (
        sum(map(os.path.getsize, list_files(*shuffle_dirs) - existing_files)) / 10_000
    )
    # A finalized sketch takes 64 bytes; a partial sketch takes 512.
    assert 64 < bytes_per_line < 256


def test_near_duplicates_are_not_materialized_per_bucket(spark):
    lines = [generate_text(n, 20) for n in range(3000)]
    docs_df = create_documents_df(
        spark, [(n, f"{line}\n{line} {n % 10}") for n, line in enumerate(lines)]
    )
    existing_files = list_files(shared_folder(spark))
    assert [row["removed_lines"] for row in collect_records(dedup_lines(docs_df))] == [
        [1]
    ] * 3000
    bytes_per_line = (
        sum(map(os.path.getsize, list_files(shared_folder(spark)) - existing_files))
        / 6000
    )
    # Storing a fingerprint for each of a line's 23 buckets would add 736 bytes.
    assert bytes_per_line < 1000


def test_candidate_pairs_are_verified_in_batches_when_they_outnumber_lines(
    spark, monkeypatch
):
    # The synthetic lines permute the same words, so all pairs are candidates but few are similar.
    words = generate_words("shuffled", 30)
    permuted_lines = [" ".join(random.Random(n).sample(words, 30)) for n in range(7)]
    rows = list(
        enumerate(
            [
                *permuted_lines,
                *(reworded(line, n) for n, line in enumerate(permuted_lines)),
            ]
        )
    )
    batches, original_links = [], line_dedup._links

    def spy_on_links(pairs_df, *args):
        batches.append(
            [(pair.one.serial, pair.other.serial) for pair in pairs_df.collect()]
        )
        return original_links(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_links", spy_on_links)
    monkeypatch.setattr(line_dedup, "MIN_CHARACTERS_PER_PASS", 1)
    monkeypatch.setattr(line_dedup, "SLICE_LINES", 4)
    result = collect_records(dedup_lines(create_documents_df(spark, rows)))
    assert {
        row["doc_id"]: row["removed_lines"] for row in result
    } == brute_force_removed_lines(rows)
    pair_counts = Counter(pair for batch in batches for pair in batch)
    assert list(pair_counts.values()) == [1] * (14 * 13 // 2)
    assert max(map(len, batches)) <= 2 * len(rows)
