"""MinHash sketches (Broder, 1997) of word sets, computed in a single aggregation over the word hashes.

Each of `NUM_HASHES` seeded hash functions takes the minimum over a set's words, which is then hashed to one byte.
The probability that two sets match on a hash approximates their Jaccard similarity, weighted by word length.
"""

import random
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    octet_length,
    sequence,
    size,
    when,
    xxhash64,
)

NUM_HASHES = 64

# Column names for the sketch (8 bits per hash) and its fingerprint (4 bits per hash).
SKETCH = [f"sketch_{part}" for part in range(NUM_HASHES // 8)]
FINGERPRINT = [f"fingerprint_{part}" for part in range(NUM_HASHES // 16)]

_LOW_NIBBLE_MASK = 0x0F0F0F0F0F0F0F0F
_EVERY_FOURTH_BIT = 0x1111111111111111
_LOW_32_BITS = (1 << 32) - 1

# Process several words per row, because looking up and updating the aggregation buffer costs more than hashing.
_LANES = range(4)


def compute_sketches(df: DataFrame) -> DataFrame:
    """Replace the `words` array with the `SKETCH` columns, dropping rows that have no words.

    Rows that are equal in all other columns must have the same words and are collapsed into one row.
    """
    key_cols = df.drop("words").columns
    offsets = when(
        size("words") > 0, sequence(lit(0), size("words") - 1, lit(len(_LANES)))
    )
    exploded = df.withColumn("place", explode(offsets))
    for lane in _LANES:
        word = coalesce(
            get("words", least(col("place") + lane, size("words") - 1)), lit("")
        )
        inverse_weight = (
            coalesce(call_function("div", lit(1 << 24), octet_length(word)), lit(0)) + 1
        )
        exploded = exploded.withColumns(
            {
                f"hash_{lane}": xxhash64(word).bitwiseAND(_LOW_32_BITS),
                f"cost_{lane}": inverse_weight,
            }
        )

    def compute_min_hash(hash_index: int) -> Column:
        # A 31-bit multiplier ensures that neither product overflows.
        multiplier = random.Random(hash_index).getrandbits(31) | 1
        weighted_hashes = (
            f"((hash_{lane} * {multiplier}) & {_LOW_32_BITS}) * cost_{lane}"
            for lane in _LANES
        )
        return expr(f"min(least({', '.join(weighted_hashes)})) AS pick_{hash_index}")

    def pack_bytes(part: int) -> str:
        return " | ".join(
            f"shiftleft(xxhash64(pick_{8 * part + byte}) & 255, {8 * byte})"
            for byte in range(8)
        )

    min_hashes = exploded.groupBy(*key_cols).agg(
        *map(compute_min_hash, range(NUM_HASHES))
    )
    return min_hashes.selectExpr(
        *key_cols,
        *(f"{pack_bytes(part)} AS {name}" for part, name in enumerate(SKETCH)),
    )


def band_key(band_index: int, hash_indices: Sequence[int]) -> Column:
    """Pack `band_index` and the sketch bytes at `hash_indices` into an integer LSH bucket key."""
    key = f"{band_index}L"
    for hash_index in hash_indices:
        key = f"shiftleft({key}, 8) | (shiftright({SKETCH[hash_index // 8]}, {8 * (hash_index % 8)}) & 255)"
    return expr(key)


def fingerprint() -> list[Column]:
    """Derive the `FINGERPRINT` columns from the `SKETCH` columns."""
    return [
        expr(f"({low} & {_LOW_NIBBLE_MASK}) | ({high} & ~{_LOW_NIBBLE_MASK}) AS {name}")
        for name, low, high in zip(FINGERPRINT, SKETCH[::2], SKETCH[1::2])
    ]


def count_matching_hashes(left: str, right: str) -> Column:
    """Count matching hashes in the fingerprints of two named tables or structs. One in 16 matches by chance."""

    def count_mismatches(name: str) -> Column:
        bits = " | ".join(
            f"shiftright({left}.{name} ^ {right}.{name}, {bit})" for bit in range(4)
        )
        return expr(f"bit_count(({bits}) & {_EVERY_FOURTH_BIT})")

    return NUM_HASHES - reduce(add, map(count_mismatches, FINGERPRINT))
