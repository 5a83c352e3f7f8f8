"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

Exact duplicates are collapsed first. Distinct lines are then bucketed with locality-sensitive hashing (LSH): each
band of a line's MinHash sketch is a join key, so lines that share half their words almost always share a bucket.
Text is fetched for the edit distance check only for lines with a similar fingerprint in one of their buckets.

Clusters of similar lines are never compared all-pairs. Each line is first checked against its neighbour in each
bucket, which connects most of a cluster. After that, only lines in different groups are compared, so no edge that
could change a group is lost.

To limit disk usage, each step materializes a narrow result and releases its shuffle before the next one starts.
Per-bucket fingerprint rows are never materialized, and the two steps with the largest fan-out run in multiple passes.
"""

import math
import random
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    position,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    split,
    sqrt,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bellwether.llm.columns import (
    document_key,
    indices,
    let,
    extract_matches,
    named_struct,
    array_sum,
)
from bellwether.llm.frames import (
    prefix_input_columns,
    with_columns_computed_once,
    input_column,
    materialize,
    restore_input_columns,
)
from bellwether.llm.minhash import (
    FINGERPRINT,
    NUM_HASHES,
    SKETCH,
    count_matching_hashes,
    band_key,
    fingerprint,
    compute_sketches,
)
from bellwether.operators.components import connected_components
from bellwether.operators.hot_keys import find_hot_keys
from bellwether.session import broadcast_if_small, repartition_across_cores

# Words consist of letters, combining marks and digits. The first alternative is a fast path for the common case.
LINE_WORD = r"\p{L}++(?=[ .,])|[\p{L}\p{M}\p{N}]++"

# Probability that two lines matching on half their hashes share no bucket, regardless of corpus size.
MISS_RATE_AT_HALF_SIMILARITY = 0.05

# Lines that collide by chance match on about 10 hashes; lines that differ in every fifth word match on over 40.
MIN_MATCHING_HASHES = 24

# Bands are widened to keep random collisions below this. Shuffling a line costs on the order of 100 comparisons.
CHANCE_LINES_PER_BUCKET = 64

# These four settings only tune performance and do not affect results.
BANDS_PER_PASS = 8
CROWDED_BUCKET_LINES = 10_000
SLICE_LINES = 256
MIN_CHARACTERS_PER_PASS = 250_000_000

_RANDOM_MATCH_RATE = 0.02
_SAMPLED_SHARE = 0.01

# Chunking parameters, in characters, for the fast similarity check. If it is inconclusive, the full check runs.
_ANCHOR_LENGTH = 12
_ANCHOR_REACH = 128
_LONGEST_PIECE = 512

# Unrelated texts need about one edit per 1.3 characters. Sizes the early rejection check; does not affect results.
_END_LENGTH_PER_EDIT = 1.5


def _tokenize(line: Column) -> Column:
    return extract_matches(lower(line), LINE_WORD)


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Return one row per normalized line, with its sketch, `line_hash` and first occurrence (`line`).

    The sketch is computed over the line's words, weighted by length to reflect their effect on edit distance.
    """
    # A partially aggregated sketch is larger than most lines, so shuffle the texts and aggregate within each task.
    # Including the input partition id in the key prevents skew from duplicate rows.
    key_cols = ["doc_id", "text_hash", "origin"]
    texts = docs.select(
        document_key().alias("document"), spark_partition_id().alias("origin"), "text"
    )
    tokenized = (
        repartition_across_cores(
            texts.select("document.*", "origin", "text"), *key_cols
        )
        .select(*key_cols, posexplode(split("text", "\n")).alias("number", "content"))
        .select(*key_cols, "number", _tokenize(col("content")).alias("words"))
        .withColumn("line_hash", xxhash64("words"))
    )
    location = named_struct(
        document=struct("doc_id", "text_hash"), number=col("number")
    )
    return (
        compute_sketches(tokenized)
        .groupBy("line_hash", *SKETCH)
        .agg(F.min(location).alias("line"))
    )


def _bands(line_count: int) -> list[Column]:
    """Build the LSH band keys, choosing the width to limit random collisions and the count to limit missed pairs."""
    width = 3
    while line_count * _RANDOM_MATCH_RATE**width > CHANCE_LINES_PER_BUCKET:
        width += 1
    num_bands = math.ceil(
        math.log(MISS_RATE_AT_HALF_SIMILARITY) / math.log(1 - 0.5**width)
    )
    rng, hash_indices = random.Random(0), []
    while len(hash_indices) < num_bands * width:
        hash_indices += rng.sample(range(NUM_HASHES), NUM_HASHES - NUM_HASHES % width)
    return [
        band_key(band, hash_indices[band * width : (band + 1) * width])
        for band in range(num_bands)
    ]


def _assign_buckets(lines: DataFrame, bands: list[Column]) -> DataFrame:
    """Return one row per line and `bucket`, with the line's hash and fingerprint."""
    return lines.select(
        "line_hash", *fingerprint(), explode(array(*bands)).alias("bucket")
    )


def _fingerprints_are_similar() -> Column:
    return count_matching_hashes("a", "b") >= MIN_MATCHING_HASHES


def _candidate_buckets(lines: DataFrame, bands: list[Column]) -> DataFrame:
    """Find the buckets where each line may have a match. Hot buckets bypass the join unfiltered to avoid skew."""
    # The sample is only used to detect hot buckets. Every line is searched, whether or not its bucket is hot.
    sample = _assign_buckets(lines.sample(_SAMPLED_SHARE, seed=0), bands)
    is_hot = col("bucket").isin(
        find_hot_keys(sample, "bucket", int(CROWDED_BUCKET_LINES * _SAMPLED_SHARE))
    )
    bucketed = _assign_buckets(lines, bands)
    # Both sides of the self-join reuse the same shuffle.
    non_hot = bucketed.filter(~is_hot)
    is_different_line = col("a.line_hash") != col("b.line_hash")
    is_match = (
        (col("a.bucket") == col("b.bucket"))
        & is_different_line
        & _fingerprints_are_similar()
    )
    candidates = (
        non_hot.alias("a")
        .join(non_hot.alias("b"), is_match, "left_semi")
        .union(bucketed.filter(is_hot))
    )
    return materialize(candidates.select("line_hash", "bucket"), "close_fingerprints")


def _find_candidate_lines(lines: DataFrame, bands: list[Column]) -> DataFrame:
    """Return near-duplicate candidates with their candidate `buckets` and a `serial` id ordered by `line`.

    Bands are processed in batches, so only one batch's shuffle data is on disk at a time.
    """
    starts = range(0, len(bands), BANDS_PER_PASS)
    batches = [
        _candidate_buckets(lines, bands[start : start + BANDS_PER_PASS])
        for start in starts
    ]
    buckets = (
        reduce(DataFrame.union, batches)
        .groupBy("line_hash")
        .agg(collect_list("bucket").alias("buckets"))
    )
    candidates = (
        lines.select("line_hash", "line", *fingerprint())
        .join(buckets, "line_hash")
        .drop("line_hash")
    )
    return candidates.orderBy("line").withColumn(
        "serial", monotonically_increasing_id()
    )


def _with_normalized_text(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each `line` reference with its normalized text (`wording`) and that text's `length`."""
    lines_by_doc = lines.groupBy("line.document").agg(
        collect_list(struct(*lines.columns)).alias("wanted")
    )
    texts = docs.select(document_key().alias("document"), "text").join(
        lines_by_doc, "document"
    )

    def attach_text(record: Column) -> Column:
        return record.withField(
            "wording", array_join(_tokenize(col("contents")[record.line.number]), " ")
        )

    with_text = with_columns_computed_once(texts, contents=split("text", "\n")).select(
        inline(transform("wanted", attach_text))
    )
    return with_text.drop("line").distinct().withColumn("length", length("wording"))


def _explode_buckets(suspects: DataFrame) -> DataFrame:
    return suspects.withColumn("bucket", explode("buckets")).drop("buckets", "wording")


def _large_buckets(suspects: DataFrame) -> DataFrame:
    """Find the buckets that must be split into multiple `slices` of about `SLICE_LINES` lines."""
    slice_counts = (
        _explode_buckets(suspects)
        .groupBy("bucket")
        .agg(ceil(count("*") / SLICE_LINES).alias("slices"))
    )
    return broadcast_if_small(
        materialize(slice_counts.filter(col("slices") > 1), "large_buckets")
    )


def _bucket_members(suspects: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Return one row per line and bucket, salted with a `slice` number to split large buckets."""
    members = (
        _explode_buckets(suspects)
        .join(large_buckets, "bucket", "left")
        .fillna({"slices": 1})
    )
    return members.withColumn(
        "slice", pmod(xxhash64("serial", "bucket"), col("slices"))
    )


def _allowed_edits(
    left_length: Column, right_length: Column, min_similarity: float
) -> Column:
    return floor(
        greatest(left_length, right_length) * (1 - min_similarity) + 1e-9
    ).cast("int")


def _may_be_similar(min_similarity: float) -> Column:
    a_length = col("a.length")
    b_length = col("b.length")
    return (
        F.abs(a_length - b_length) <= _allowed_edits(a_length, b_length, min_similarity)
    ) & _fingerprints_are_similar()


def _distinct_pairs(pairs: DataFrame, group_col: str) -> DataFrame:
    """Deduplicate unordered (`a`, `b`) pairs into `one` and `other` structs of `serial`, `length` and `group`."""
    sides = [
        struct(
            f"{side}.serial",
            f"{side}.length",
            col(f"{side}.{group_col}").alias("group"),
        )
        for side in "ab"
    ]
    return pairs.select(
        least(*sides).alias("one"), greatest(*sides).alias("other")
    ).distinct()


def _adjacent_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    current = struct("serial", "length", *FINGERPRINT)
    previous = lag(current).over(
        Window.partitionBy("bucket", "slice").orderBy(*FINGERPRINT, "serial")
    )
    pairs = members.select(current.alias("a"), previous.alias("b"))
    return _distinct_pairs(pairs.filter(_may_be_similar(min_similarity)), "serial")


def _pairs_across_groups(members: DataFrame, min_similarity: float) -> DataFrame:
    """Find candidate pairs of lines in different groups.

    Each line probes every slice of its bucket. Lines in a large bucket's largest group do not probe at all.
    """
    group_sizes = members.filter(col("slices") > 1).groupBy("bucket", "root").count()
    largest_groups = group_sizes.groupBy("bucket").agg(
        max_by("root", "count").alias("largest")
    )
    with_largest = members.join(
        broadcast_if_small(materialize(largest_groups, "largest_groups")),
        "bucket",
        "left",
    )
    all_slices = explode(sequence(lit(0).cast("long"), col("slices") - 1))
    probes = with_largest.filter(~col("root").eqNullSafe(col("largest"))).withColumn(
        "slice", all_slices
    )
    # Force a sort-merge join: Spark's size estimate ignores the bucket explode and could trigger a broadcast.
    pairs = probes.alias("a").join(
        members.alias("b").hint("merge"), ["bucket", "slice"]
    )
    is_new_pair = (col("a.root") < col("b.root")) | (col("b.root") == col("a.largest"))
    return _distinct_pairs(
        pairs.filter(is_new_pair & _may_be_similar(min_similarity)), "root"
    )


def _exclude_checked_pairs(pairs: DataFrame, checked: DataFrame) -> DataFrame:
    is_same_pair = [
        col(f"new.{side}.serial") == col(f"old.{side}.serial")
        for side in ("one", "other")
    ]
    return pairs.alias("new").join(checked.alias("old"), is_same_pair, "left_anti")


def _edit_bound_by_words(left: Column, right: Column) -> Column:
    """Compute an upper bound on the edit distance in linear time by replacing every word that differs."""

    def replacement_cost(left_word: Column, right_word: Column) -> Column:
        return when(left_word == right_word, 0).otherwise(
            greatest(length(left_word), length(right_word)) + 1
        )

    return array_sum(
        zip_with(split(left, " "), split(right, " "), replacement_cost),
        lambda edits: edits,
    )


def _edit_bound_by_bigrams(left: Column, right: Column) -> Column:
    """Compute an upper bound on the edit distance that tolerates inserted and deleted words.

    If the shared word bigrams appear in the same order in both texts, their first words can be kept, and the bound
    is the cost of deleting the rest of one text and inserting the rest of the other. Returns null otherwise.
    """

    def extract_bigrams(text: Column) -> Column:
        return extract_matches(text, r"(?=(\S++(?: \S++)?))\S++", 1)

    def compute_bound(bigrams: Column) -> Column:
        shared = array_intersect(bigrams[0], bigrams[1])
        matched_length = array_sum(
            shared, lambda bigram: length(substring_index(bigram, " ", 1)) + 1
        )
        return when(
            shared == array_intersect(bigrams[1], bigrams[0]),
            length(left) + length(right) + 2 - 2 * matched_length,
        )

    return let(array(extract_bigrams(left), extract_bigrams(right)), compute_bound)


def _edit_bound_by_anchors(left: Column, right: Column) -> Column:
    """Compute an upper bound on the edit distance that tolerates repeated and moved words.

    The texts are split at anchors, short substrings that occur at nearby positions in both. The bound is the sum
    of the edit distances of the resulting chunks.
    """

    def accumulate_edits(acc: Column, left_end: Column, right_end: Column) -> Column:
        left_size = left_end - acc.one
        right_size = right_end - acc.other
        left_chunk = substr(left, acc.one, left_size)
        right_chunk = substr(right, acc.other, right_size)
        max_size = greatest(left_size, right_size)
        edits = (
            when(left_chunk == right_chunk, 0)
            .when(max_size <= _LONGEST_PIECE, levenshtein(left_chunk, right_chunk))
            .otherwise(max_size)
        )
        return acc.edits + edits

    def match_anchor(acc: Column, left_pos: Column) -> Column:
        start = acc.other + greatest(left_pos - acc.one - _ANCHOR_REACH, lit(0))
        search_text = substr(right, start, lit(2 * _ANCHOR_REACH + _ANCHOR_LENGTH))
        match_pos = (
            start
            - 1
            + position(substr(left, left_pos, lit(_ANCHOR_LENGTH)), search_text)
        )

        def split_at(right_pos: Column) -> Column:
            next_acc = named_struct(
                one=left_pos,
                other=right_pos,
                edits=accumulate_edits(acc, left_pos, right_pos),
            )
            return when(right_pos >= start, next_acc).otherwise(acc)

        return let(match_pos, split_at)

    # The spacing balances two costs: each split scans the whole text, and each chunk takes quadratic time.
    spacing = least(
        sqrt(length(left)).cast("int") + _ANCHOR_LENGTH // 2, lit(_ANCHOR_REACH)
    )
    positions = sequence(lit(1), length(left), spacing)
    initial = named_struct(one=lit(1), other=lit(1), edits=lit(0))
    return aggregate(
        positions,
        initial,
        match_anchor,
        lambda acc: accumulate_edits(acc, length(left) + 1, length(right) + 1),
    )


def _ends_within_edit_limit(left: Column, right: Column, max_edits: Column) -> Column:
    """Return false if the prefixes or suffixes alone exceed `max_edits`, e.g. when only a middle passage is shared.

    Removing the same number of characters from the same end of both texts never increases their edit distance.
    """
    affix_length = (max_edits * _END_LENGTH_PER_EDIT).cast("int") + 4
    trim_length = greatest(greatest(length(left), length(right)) - affix_length, lit(0))
    prefixes = (F.left(text, length(text) - trim_length) for text in (left, right))
    suffixes = (substr(text, trim_length + 1) for text in (left, right))
    return (levenshtein(*prefixes) <= max_edits) & (levenshtein(*suffixes) <= max_edits)


def _are_similar(
    left: Column, right: Column, min_similarity: float, likely: bool
) -> Column:
    """Check exactly whether two texts meet `min_similarity`. The `likely` hint only picks the first fast path."""
    max_edits = _allowed_edits(length(left), length(right), min_similarity)
    is_long = length(left) > 2 * _LONGEST_PIECE

    def is_within_distance(threshold: Column) -> Column:
        return call_function("levenshtein", left, right, threshold) >= 0

    # Run the cheapest check first. A low Levenshtein threshold is enough for most similar lines.
    is_fast_match = (
        (_edit_bound_by_words(left, right) <= max_edits)
        | (is_long & (_edit_bound_by_bigrams(left, right) <= max_edits))
        | (_edit_bound_by_anchors(left, right) <= max_edits)
        | (is_long & is_within_distance(shiftright(max_edits, 2)))
    )
    may_match = _ends_within_edit_limit(left, right, max_edits)
    is_match = is_fast_match | (may_match & is_within_distance(max_edits))
    return (
        is_match
        if likely
        else when(is_long, is_match).otherwise(
            may_match & is_within_distance(max_edits)
        )
    )


def _links(
    pairs: DataFrame, suspects: DataFrame, min_similarity: float, likely: bool
) -> DataFrame:
    """Return an edge between the two groups of each pair whose texts meet `min_similarity`."""
    for side in ("one", "other"):
        texts = suspects.select(
            col("serial").alias(f"{side}_serial"),
            col("wording").alias(f"{side}_wording"),
        )
        pairs = pairs.join(texts, col(f"{side}.serial") == col(f"{side}_serial"))
    matches = pairs.filter(
        _are_similar(col("one_wording"), col("other_wording"), min_similarity, likely)
    )
    return materialize(
        matches.select(
            col("one.group").alias("one"), col("other.group").alias("other")
        ),
        "links",
    )


def _verify_pairs(
    pairs: DataFrame, suspects: DataFrame, min_similarity: float, likely: bool
) -> DataFrame:
    """Verify candidate pairs by edit distance and return the resulting edges.

    Each pair shuffles a line's text, and pairs can far outnumber lines. Verification therefore runs in passes that
    each shuffle about as much text as `suspects` contains.
    """
    shuffle_chars = pairs.agg(F.sum("one.length")).first()[0] or 1
    candidate_chars = suspects.agg(F.sum("length")).first()[0] or 1
    num_passes = math.ceil(
        shuffle_chars / max(candidate_chars, MIN_CHARACTERS_PER_PASS)
    )
    batches = (
        pairs.filter(pmod(xxhash64("one", "other"), lit(num_passes)) == i)
        for i in range(num_passes)
    )
    return reduce(
        DataFrame.union,
        (_links(batch, suspects, min_similarity, likely) for batch in batches),
    )


def _first_of_each_group(docs: DataFrame, min_similarity: float) -> DataFrame:
    lines = materialize(distinct_lines(docs), "lines")
    candidates = materialize(
        _find_candidate_lines(lines, _bands(lines.count())), "close_lines"
    )
    suspects = materialize(_with_normalized_text(candidates, docs), "suspect_lines")
    large_buckets = _large_buckets(suspects)

    adjacent_pairs = materialize(
        _adjacent_pairs(_bucket_members(suspects, large_buckets), min_similarity),
        "adjacent_pairs",
    )
    groups = connected_components(
        _verify_pairs(adjacent_pairs, suspects, min_similarity, likely=True)
    ).toDF("serial", "root")

    grouped = suspects.join(groups, "serial", "left").withColumn(
        "root", coalesce("root", "serial")
    )
    cross_group_pairs = _pairs_across_groups(
        _bucket_members(grouped, large_buckets), min_similarity
    )
    unchecked_pairs = materialize(
        _exclude_checked_pairs(cross_group_pairs, adjacent_pairs), "pairs_across_groups"
    )
    merged_groups = connected_components(
        _verify_pairs(unchecked_pairs, suspects, min_similarity, likely=False)
    )

    duplicates = candidates.join(groups.union(merged_groups), "serial", "left_semi")
    return lines.select("line").join(duplicates, "line", "left_anti")


def dedup_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return every row with duplicate lines removed from `text` and their zero-based indices in `removed_lines`.

    Text is split on `\\n`, and lines are compared as lowercase words without punctuation. Two lines match if
    1 - edit distance / longer length is at least `min_similarity`. The first occurrence in each connected component
    is kept, ordered by id (nulls first) and then line number. Different texts with the same id are ordered by hash.

    Every match is verified, but candidate pairs are found by word overlap. Recall is about 95% when shared words
    make up half of the two lines' words, and close to 100% at two thirds. Lines in which most words are misspelled
    are usually missed.

    Lines without a letter or digit are always kept. Null text stays null, and a text may become empty. Rows with
    the same id and text are treated as one document and get the same result. Comparing two heavily edited lines
    takes time quadratic in their length.
    """
    if not 0 <= min_similarity <= 1:
        raise ValueError("need a similarity from 0 to 1")
    first_occurrences = _first_of_each_group(docs, min_similarity)
    per_document = first_occurrences.groupBy("line.document").agg(
        collect_list("line.number").alias("firsts")
    )
    df = prefix_input_columns(docs, document=document_key()).join(
        per_document, "document", "left"
    )
    contents = col("contents")
    line_numbers = indices(size(contents))
    removal_candidates = array_except(line_numbers, coalesce("firsts", array()))
    df = with_columns_computed_once(df, contents=split(input_column("text"), "\n"))
    df = with_columns_computed_once(
        df,
        removed_lines=F.filter(
            removal_candidates, lambda i: contents[i].rlike(LINE_WORD)
        ),
    )
    retained_lines = transform(
        array_except(line_numbers, "removed_lines"), lambda i: contents[i]
    )
    text = when(size("removed_lines") > 0, array_join(retained_lines, "\n")).otherwise(
        input_column("text")
    )
    return restore_input_columns(df, "removed_lines", text=text)
