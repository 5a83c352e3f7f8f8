"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees on lexical features.

Features are built-in expressions. Spark's `GBTClassifier` is trained on a bounded sample and its trees are
compiled into one SQL expression, so inference needs no shuffle or Python UDF.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    pmod,
    regexp_extract,
    replace,
    substring_index,
    when,
    xxhash64,
)

from bellwether.llm.columns import ascii_lower, count_matches, named_struct, array_sum
from bellwether.llm.frames import (
    prefix_input_columns,
    with_columns_computed_once,
    input_column,
    materialize,
    restore_input_columns,
)
from bellwether.session import cached

ALLOW, BLOCK = "allow", "block"

# Suffixes are hashed into this many buckets, which bounds the statistics table regardless of cardinality.
SUFFIX_CELLS = 65_536
# Each suffix's block rate is smoothed toward the global rate, with a prior weight of this many URLs.
SUFFIX_PRIOR_URLS = 20
TRAINING_ROWS_PER_TASK = 10_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A trained model: a SQL expression for the log-odds of blocking, and the suffix statistics its features use."""

    log_odds: str
    suffixes: DataFrame
    blocked_share: float


def _parse_urls(df: DataFrame) -> DataFrame:
    """Prefix the input columns and add `url`, `host`, `path`, `query`, the host `suffix` and its hash bucket `cell`."""
    url = coalesce(col("url"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = with_columns_computed_once(
        prefix_input_columns(df, url=url),
        host=ascii_lower(host),
        path=path,
        query=query,
    )
    parsed = parsed.withColumn("suffix", substring_index("host", ".", -1))
    return parsed.withColumn("cell", pmod(xxhash64("suffix"), lit(SUFFIX_CELLS)))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def entropy_term(character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return -probability * log2(probability)

    return when(
        text != "", array_sum(array_distinct(F.split(text, "")), entropy_term, "double")
    ).otherwise(0.0)


def _match_ratio(text: Column, pattern: str) -> Column:
    return count_matches(text, pattern) / greatest(length(text), lit(1))


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, blocked_share: float
) -> DataFrame:
    url = col("url")
    host = col("host")
    path = col("path")
    url_count, blocked_count = (
        coalesce(name, lit(0)) for name in ("suffix_urls", "suffix_blocked")
    )
    features = {
        "length": length(url),
        "host length": length(host),
        "path length": length(path),
        "host depth": count_matches(host, r"[^.]+"),
        "path depth": count_matches(path, r"[^/]+"),
        "digit ratio": _match_ratio(url, r"[0-9]"),
        "host digit ratio": _match_ratio(host, r"[0-9]"),
        "host vowel ratio": _match_ratio(host, r"[aeiou]"),
        "host hyphens": count_matches(host, r"-"),
        "entropy": _entropy(url),
        "host entropy": _entropy(host),
        "parameters": count_matches(col("query"), r"[^&]+"),
        "escapes": count_matches(url, r"[%@]"),
        "suffix length": length("suffix"),
        "suffix frequency": url_count,
        "suffix blocked share": (blocked_count + SUFFIX_PRIOR_URLS * blocked_share)
        / (url_count + SUFFIX_PRIOR_URLS),
    }
    vector = array(*(feature.cast("double") for feature in features.values()))
    return with_columns_computed_once(
        parsed.join(broadcast(suffix_stats), "cell", "left"), features=vector
    )


def _tree_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a tree's debug string into nested SQL `if` expressions."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left_sql = _tree_sql(lines)
        next(lines)
        return (
            f"if(features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_sql(lines)})"
        )
    return f"{float(line.removeprefix('Predict:'))}D"


def train_url_model(
    labelled: DataFrame,
    max_rows: int = 50_000,
    trees: int = 20,
    depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train gradient-boosted trees on `url` with the boolean label `blocked`. Rows with a null label are ignored.

    Suffix statistics use every labelled row. The trees are trained on at most `max_rows` distinct rows sampled
    with `seed`, so a heavily duplicated URL counts as one example. Given only one class, the model always predicts
    that class; given no rows, it allows everything.
    """
    labelled = labelled.select("url", "blocked").filter(isnotnull("blocked"))
    counts = (
        count("*").alias("suffix_urls"),
        count_if(input_column("blocked")).alias("suffix_blocked"),
    )
    suffix_stats = materialize(
        _parse_urls(labelled).groupBy("cell").agg(*counts), "suffixes"
    )
    url_count, blocked_count = (
        total or 0
        for total in suffix_stats.select(
            F.sum("suffix_urls"), F.sum("suffix_blocked")
        ).first()
    )
    if blocked_count in (0, url_count):
        return UrlModel(
            f"{math.log((blocked_count + 1) / (url_count - blocked_count + 1))}D",
            suffix_stats,
            0.0,
        )

    sample_hash = xxhash64(lit(seed), "url", "blocked")
    # Downsample first so the final sort and limit only process about `max_rows` rows.
    downsampled = labelled.filter(
        sample_hash / 2.0**64 + 0.5 <= 1.2 * max_rows / url_count
    ).distinct()
    sample = (
        downsampled.orderBy(sample_hash)
        .limit(max_rows)
        .repartition(math.ceil(min(url_count, max_rows) / TRAINING_ROWS_PER_TASK))
    )
    examples = _with_features(
        _parse_urls(sample), suffix_stats, blocked_count / url_count
    ).sortWithinPartitions("url", input_column("blocked"))
    label = input_column("blocked").cast("double").alias("label")
    examples = examples.select(array_to_vector("features").alias("features"), label)
    with cached(examples):
        gbt_model = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed
        ).fit(examples)
    # The GBT margin is half the log-odds, so double each tree's weight.
    terms = [
        f"{2 * weight}D * {_tree_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    ]
    return UrlModel(" + ".join(terms), suffix_stats, blocked_count / url_count)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest rule that matches `host` and `path`. Block rules take precedence on ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rules_array = array(
        *(
            named_struct(**{name: lit(value) for name, value in rule._asdict().items()})
            for rule in sorted_rules
        )
    )

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), col("host")).endswith(
            concat(lit("."), rule.host)
        )
        return host_matches & col("path").startswith(rule.path)

    return get(
        F.filter(
            rules_array.cast("array<struct<verdict:string,host:string,path:string>>"),
            matches_url,
        ),
        0,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, the matching `rule`, `block_score` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path follows
    it, up to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule determines the
    verdict. If no rule matches, the verdict is `block` when the model's predicted probability exceeds `threshold`.
    Rows are classified independently.
    """
    df = _with_features(_parse_urls(pages), model.suffixes, model.blocked_share)
    df = with_columns_computed_once(
        df,
        rule=_longest_matching_rule(rules),
        block_score=1 / (1 + exp(-expr(model.log_odds))),
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    rule = concat("rule.host", "rule.path")
    verdict = coalesce("rule.verdict", model_verdict)
    return restore_input_columns(
        df, "host", "path", "block_score", rule=rule, verdict=verdict
    )
