"""Small synthetic corpora for the operator tests."""

import random
import re

from pyspark.sql import DataFrame

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "One TWO"),
    (6, "Ünï\u00a0cödé İ \u212a 😀 \x1c漢字。\r\nSecond\x00 line."),
    (7, "A repeated row says this."),
    (7, "A repeated row says this."),
    (7, "The same id says another thing."),
    (None, "A row may lack its id."),
    (None, None),
    (-(2**62), "Ids may be far apart."),
    (2**63 - 1, "Ids may be far apart."),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(seed, num_words: int, words_per_line: int = 40) -> str:
    """Generate lines of random words, ending each line with a period."""
    words = generate_words(seed, num_words)
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, num_words, words_per_line)
    )


def reworded(text: str, seed) -> str:
    """Return `text` with one randomly chosen word replaced."""
    words = text.split(" ")
    words[random.Random(seed).randrange(len(words) - 1)] = generate_words(
        f"new {seed}", 1
    )[0]
    return " ".join(words)


def create_documents_df(
    spark, rows, schema: str = DOCUMENT_SCHEMA, partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, schema).repartition(partitions)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def null_first(doc_id: int | None) -> tuple:
    return (doc_id is not None, doc_id)


def brute_force_connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component by checking every pair."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def reference_simhash(weighted_hashes: list[tuple[int, int]]) -> int:
    total_weight = sum(weight for _, weight in weighted_hashes)
    bit_weights = [
        sum(weight for value, weight in weighted_hashes if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_weights[bit] > total_weight)
