"""Near-duplicate document detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each of which keys a hash table. Two nearby fingerprints must be within a
smaller distance in at least one segment, so each fingerprint probes a small Hamming ball around its segments and
checks the full distance to each candidate. Only distinct fingerprints are searched, so exact duplicates add no
search cost, and a fingerprint's neighbour count is bounded by the size of its Hamming ball.
"""

from functools import reduce
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from bellwether.llm.columns import (
    WORD,
    ascii_lower,
    document_key,
    indices,
    let,
    extract_matches,
    text_or_empty,
)
from bellwether.llm.frames import (
    prefix_input_columns,
    materialize,
    restore_input_columns,
)
from bellwether.llm.simhash import (
    BITS,
    bit_ranges,
    distance,
    bit_mask,
    compute_simhashes,
)
from bellwether.operators.components import connected_components
from bellwether.operators.hot_keys import with_group_totals

MAX_BUCKET_SIZE = 2048

_BUCKET_KEY = ["segment", "value"]


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    def hash_shingle(start: Column) -> Column:
        parts = [
            part
            for offset in range(shingle_words)
            for part in (lit(" "), words[start + offset])
        ]
        return xxhash64(concat(*parts[1:]))

    is_short = size(words).between(1, shingle_words - 1)
    hashes = transform(indices(size(words) - shingle_words + 1), hash_shingle)
    return when(is_short, array(xxhash64(array_join(words, " ")))).otherwise(hashes)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return `document`, `copies` (row count) and `fingerprint` for each distinct id and text per partition."""
    hashes = let(
        extract_matches(ascii_lower(text_or_empty()), WORD),
        lambda words: _shingle_hashes(words, shingle_words),
    )
    features = docs.select(
        document_key().alias("document"), hashes.alias("features")
    ).select("document.*", "features")
    fingerprints = compute_simhashes(
        features, hash_of=lambda feature: feature, weight_of=lambda _: lit(1)
    )
    return fingerprints.select(
        struct("doc_id", "text_hash").alias("document"), "copies", "fingerprint"
    )


def _expand_hamming_ball(points: DataFrame, segment: range, radius: int) -> DataFrame:
    """Expand each point to one row per `value` within `radius` bits of its original segment value (`own`)."""
    value, flipped = col("value"), col("flipped")
    segment_value = col("fingerprint").bitwiseAND(bit_mask(segment))
    initial_cols = {
        "segment": lit(segment.start),
        "own": segment_value,
        "value": segment_value,
        "flipped": lit(segment.stop),
    }
    ball = points.withColumns(initial_cols)
    no_flip = lit(segment.start - 1)
    for _ in range(radius):
        # Each iteration flips at most one bit, always lower than the previously flipped bit.
        ball = ball.withColumn(
            "flipped", explode(sequence(no_flip, greatest(flipped - 1, no_flip)))
        )
        flip_mask = when(flipped > no_flip, expr("shiftleft(1L, flipped)")).otherwise(0)
        ball = ball.withColumn("value", value.bitwiseXOR(flip_mask))
    return ball.drop("flipped")


def _expand_hamming_balls(points: DataFrame, radii: dict[range, int]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            _expand_hamming_ball(points, segment, radius)
            for segment, radius in radii.items()
        ],
    )


def _find_neighbor_pairs(
    queries: DataFrame,
    indexed: DataFrame | None,
    segments: list[range],
    max_distance: int,
) -> DataFrame:
    """Find (`node`, `partner`) pairs within `max_distance` bits, searching `indexed`, or `queries` if it is None."""
    # If every segment differed by more than its radius, the total distance would exceed `max_distance`.
    radii = {
        segment: (max_distance - i) // len(segments)
        for i, segment in enumerate(segments)
    }
    probes = _expand_hamming_balls(queries, radii)
    if indexed is None:
        # A self-join finds pairs in both directions, so only probe from the point with the greater segment value.
        indexed = queries
        probes = probes.filter(col("value") <= col("own"))
    hash_table = _expand_hamming_balls(
        indexed, dict.fromkeys(segments, 0)
    ).withColumnsRenamed({"node": "partner", "fingerprint": "found"})
    is_neighbor = distance(col("fingerprint"), col("found")).between(1, max_distance)
    return (
        probes.join(hash_table, _BUCKET_KEY)
        .filter(is_neighbor)
        .select("node", "partner")
    )


def find_hamming_edges(
    points: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all (`node`, `partner`) edges between `points` at most `max_distance` bits apart. Edges may repeat.

    `points` must have a `node` and a distinct `fingerprint` per row. A bucket larger than `max_bucket_size` would
    cause an all-pairs comparison in a single task. Its points are removed from the segment tables and probe their
    full 64-bit Hamming ball instead, which finds the same edges at a fixed cost per point.
    """
    if max_bucket_size is None:
        max_bucket_size = max(MAX_BUCKET_SIZE, comb(BITS, max_distance))
    segments = bit_ranges(min(num_segments, max_distance + 1))
    bucketed = _expand_hamming_balls(points, dict.fromkeys(segments, 0))
    hot_buckets = (
        bucketed.groupBy(_BUCKET_KEY).count().filter(col("count") > max_bucket_size)
    )
    if hot_buckets.isEmpty():
        return _find_neighbor_pairs(points, None, segments, max_distance)
    hot_points = materialize(
        bucketed.join(hot_buckets, _BUCKET_KEY, "left_semi")
        .select(points.columns)
        .distinct(),
        "crowded",
    )
    non_hot_points = points.join(hot_points, "fingerprint", "left_anti")
    non_hot_edges = _find_neighbor_pairs(non_hot_points, None, segments, max_distance)
    return non_hot_edges.union(
        _find_neighbor_pairs(hot_points, points, bit_ranges(1), max_distance)
    )


def _fingerprint_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the `_compute_fingerprints` rows with `root`, the smallest document key in each connected component."""
    if shingle_words < 1 or not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"need shingles of at least one word and a distance below {BITS // 2}"
        )
    fingerprints = materialize(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("node")),
        "points",
    )
    roots = connected_components(
        find_hamming_edges(points, max_distance)
    ).withColumnRenamed("node", "document")
    with_roots = fingerprints.join(roots, "document", "left").withColumn(
        "reached", coalesce("root", "document")
    )
    return with_group_totals(
        with_roots.drop("root"), ["fingerprint"], "document", root=(F.min, "reached")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, signed 64-bit `fingerprint` and `component_id` (the smallest id in its component).

    Features are the XXH64 hashes of all shingles of `shingle_words` words, including repeats, after ASCII
    lowercasing. A shorter text is a single shingle. A text that is null or has no words gets fingerprint 0 and is
    matched like any other. Documents are connected when their fingerprints differ in at most `max_distance` bits.

    Duplicate rows are preserved. Null ids sort first. Other columns are ignored.
    """
    components = _fingerprint_components(docs, shingle_words, max_distance).withColumn(
        "copy", explode(indices(col("copies")))
    )
    return components.select(
        "document.doc_id", "fingerprint", col("root.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each group in `near_duplicate_groups`."""
    canonical_docs = _fingerprint_components(docs, shingle_words, max_distance).filter(
        col("document") == col("root")
    )
    # Duplicate rows are collapsed map-side, and the join reuses the same shuffle.
    deduplicated = prefix_input_columns(docs, document=document_key()).dropDuplicates(
        ["document"]
    )
    return restore_input_columns(
        deduplicated.join(canonical_docs.select("document").distinct(), "document")
    )
