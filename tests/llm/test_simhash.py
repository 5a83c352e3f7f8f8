import random
from operator import itemgetter

from pyspark.sql.functions import array, lit

from bellwether.llm.simhash import compute_simhashes
from tests.helpers import make_df
from tests.llm.corpus import collect_records, reference_simhash

ITEM_SCHEMA = "item int, features array<struct<hash:long,weight:long>>"


def compute_fingerprints(spark, rows) -> dict[int, tuple[int, int, int]]:
    simhashes_df = compute_simhashes(
        make_df(spark, rows, ITEM_SCHEMA).coalesce(1),
        itemgetter("hash"),
        itemgetter("weight"),
    )
    return {
        row["item"]: (row["fingerprint"] % 2**64, row["weight"], row["copies"])
        for row in collect_records(simhashes_df)
    }


def test_simhash_matches_bitwise_reference_across_feature_counts(spark):
    rng = random.Random(1)
    features_by_item = {
        n: [(rng.randrange(-(2**63), 2**63), rng.randint(1, 3)) for _ in range(n)]
        for n in range(14)
    }
    expected = {
        n: (reference_simhash(features), sum(weight for _, weight in features), 2)
        for n, features in features_by_item.items()
    }
    assert compute_fingerprints(
        spark, [*features_by_item.items(), *features_by_item.items(), (99, None)]
    ) == expected | {99: (0, 0, 1)}


def test_max_total_weight_does_not_overflow_and_tied_bits_are_zero(spark):
    half_limit = 2**30
    rows = [
        (1, [(-1, half_limit), (-1, half_limit - 1)]),
        (2, [(-1, half_limit), (0, half_limit - 1)]),
        (3, [(-1, half_limit - 1), (0, half_limit - 1)]),
    ]
    expected = {
        1: (2**64 - 1, 2 * half_limit - 1, 1),
        2: (2**64 - 1, 2 * half_limit - 1, 1),
        3: (0, 2 * half_limit - 2, 1),
    }
    assert compute_fingerprints(spark, rows) == expected


def test_duplicate_item_weights_are_not_summed_across_partitions(spark):
    duplicates_df = spark.range(12, numPartitions=4).select(
        lit(1).alias("item"), array(lit(-77)).alias("features")
    )
    actual = collect_records(
        compute_simhashes(
            duplicates_df, lambda feature: feature.cast("long"), lambda _: lit(2**29)
        )
    )
    assert actual == [{"item": 1, "copies": 3, "weight": 2**29, "fingerprint": -77}] * 4
