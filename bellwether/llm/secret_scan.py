"""Detect credentials in text with regex patterns and randomness tests, using only built-in functions.

Any long run of characters used in keys is a candidate. The null hypothesis is that it is ordinary text: a name,
a path or an identifier. Such a string of n characters has a nonrandomness score of roughly `sqrt(n)` or more, so
the amount by which a candidate falls below that is a z-score against the null. A short token can never reach the
same significance as a long one. Candidates with the same encoding and similar length form a corpus-wide test
family, and the Benjamini-Hochberg procedure sets a threshold per family. Clearly ordinary candidates would only
reduce statistical power, so those with a p-value above 0.5 are discarded and the remaining p-values are doubled
(Zhao, Small and Su, 2019).

The corpus is read twice. Only a fixed-size histogram is shuffled.
"""

from collections import Counter
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    rtrim,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from bellwether.llm.columns import (
    let,
    extract_matches,
    named_struct,
    prefix_sums,
    text_or_empty,
)
from bellwether.llm.frames import (
    prefix_input_columns,
    with_columns_computed_once,
    restore_input_columns,
)
from bellwether.llm.randomness import detect_encoding, nonrandomness_score

# Secret kind -> (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM)

CANDIDATE = r"[\w+/-]{16,}={0,2}"
# A surrounding path or prefix makes a key look less random, so long segments are also tested separately.
CANDIDATE_PART = r"[A-Za-z0-9]{16,}"

# About 1 in 10,000 random tokens exceeds this score. Tokens above it count as non-random regardless of length.
MAX_NONRANDOMNESS_SCORE = 4.6

# Z-scores are rounded down to discrete steps, which bounds the histogram size and is conservative.
STEPS_PER_Z = 20
MAX_Z = 10


def _find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each match's `start` and `end` in code points, with the text of capture `group` as `value`."""

    def build_spans(matches: Column) -> Column:
        def segment_lengths(gaps: Column) -> Column:
            return transform(matches, lambda match, i: length(gaps[i]) + length(match))

        ends = prefix_sums(let(split(text, pattern), segment_lengths))
        spans = zip_with(
            matches,
            ends,
            lambda match, end: named_struct(
                value=match, start=end - length(match), end=end
            ),
        )
        if group:
            spans = zip_with(
                spans,
                extract_matches(text, pattern, group),
                lambda span, value: span.withField("value", value),
            )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(extract_matches(text, pattern), build_spans)


def _score_candidate(candidate: Column) -> Column:
    """Return a candidate's test `family` and z-score `step`, or null for a plain word or number (not tested)."""

    def score_token(token: Column) -> Column:
        num_char_classes = sum(
            token.rlike(pattern).cast("int") for pattern in ("[a-z]", "[A-Z]", "[0-9]")
        )
        z_score = let(
            nonrandomness_score(token),
            lambda score: when(
                score <= MAX_NONRANDOMNESS_SCORE, sqrt(length(token)) - score
            ),
        )
        step = floor(least(greatest(z_score, lit(0)), lit(MAX_Z)) * STEPS_PER_Z)
        family = concat_ws(":", detect_encoding(token), length(F.bin(length(token))))
        return when(num_char_classes > 1, named_struct(family=family, step=step))

    return let(rtrim(candidate, lit("=")), score_token)


def _split_candidate(candidate: Column) -> Column:
    """Split a candidate that contains separators into long segments, with offsets relative to the candidate."""
    return _find_match_spans(
        when(candidate.rlike("[_+/-]"), candidate).otherwise(""), CANDIDATE_PART
    )


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest z-score step that meets the Benjamini-Hochberg criterion for each family with discoveries."""
    matches_df = docs.select(
        explode(extract_matches(text_or_empty(), CANDIDATE)).alias("run")
    )
    match = col("run")
    candidates = matches_df.select(
        explode(array_append(_split_candidate(match).value, match)).alias("candidate")
    )
    scored = with_columns_computed_once(
        candidates, evidence=_score_candidate(col("candidate"))
    ).select("evidence.*")
    histogram = sorted(
        scored.filter("step > 0").groupBy("family", "step").count().collect(),
        reverse=True,
    )
    test_counts = Counter()
    discovery_counts = Counter()
    thresholds = {}
    for family, _, count in histogram:
        test_counts[family] += count
    for family, step, count in histogram:
        discovery_counts[family] += count
        expected_false_positives = (
            2 * test_counts[family] * NormalDist().cdf(-step / STEPS_PER_Z)
        )
        if expected_false_positives <= false_discovery_rate * discovery_counts[family]:
            thresholds[family] = step
    return thresholds


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`, `value_start`) spans to each row.

    Offsets are zero-based code points and `end` is exclusive. `kind` is either a key of `SECRET_PATTERNS`, each
    matched left to right without overlap, or `random` for secrets found by the randomness tests. The secret itself
    begins at `value_start`; an `assign` span starts earlier, at the key name. Spans are sorted by start and then in
    `SECRET_KINDS` order, and spans of different kinds may overlap. Null text yields no spans. Duplicate rows count
    as separate tests.
    """
    if not 0 <= false_discovery_rate < 0.5:
        raise ValueError("need a false discovery rate from 0 to below 0.5")
    thresholds = compute_fdr_thresholds(docs, false_discovery_rate)
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    ).cast("map<string,int>")
    text = col("text")

    def is_significant(span: Column) -> Column:
        return let(
            _score_candidate(span.value),
            lambda score: score.step >= threshold_map[score.family],
        )

    def find_random_spans(candidate: Column) -> Column:
        def to_absolute_span(part: Column) -> Column:
            return named_struct(
                value=part.value,
                start=candidate.start + part.start,
                end=candidate.start + part.end,
            )

        parts = transform(
            F.filter(_split_candidate(candidate.value), is_significant),
            to_absolute_span,
        )
        return when(is_significant(candidate), array(candidate)).otherwise(parts)

    def find_spans(kind: str) -> Column:
        if kind == RANDOM:
            spans = flatten(
                transform(_find_match_spans(text, CANDIDATE), find_random_spans)
            )
        else:
            pattern, group, min_length = SECRET_PATTERNS[kind]
            spans = F.filter(
                _find_match_spans(text, pattern, group),
                lambda span: length(span.value) >= min_length,
            )
        return transform(spans, lambda span: with_sort_key(kind, span))

    def with_sort_key(kind: str, span: Column) -> Column:
        secret = named_struct(
            kind=lit(kind),
            start=span.start,
            end=span.end,
            value_start=span.end - length(span.value),
        )
        return named_struct(
            start=span.start, rank=lit(SECRET_KINDS.index(kind)), secret=secret
        )

    sorted_secrets = sort_array(concat(*map(find_spans, SECRET_KINDS))).secret
    return restore_input_columns(
        with_columns_computed_once(
            prefix_input_columns(docs, text=text_or_empty()), secrets=sorted_secrets
        ),
        "secrets",
    )
