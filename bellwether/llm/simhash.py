"""64-bit SimHash fingerprints (Charikar, 2002), computed in a single aggregation over hashed features."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    spark_partition_id,
    when,
)

BITS = 64

# Each 64-bit sum packs two counters: one for bit i in the low half and one for bit i + 32 in the high half.
_BOTH_HALVES = (1 << 32) | 1

# Process several features per row, since looking up and updating the group costs more than the arithmetic.
_LANES = range(4)


def compute_simhashes(
    items: DataFrame,
    hash_of: Callable[[Column], Column],
    weight_of: Callable[[Column], Column],
) -> DataFrame:
    """Replace each item's `features` array with its `fingerprint`, total feature `weight` and number of `copies`.

    A fingerprint bit is 1 if features with that hash bit set account for over half the weight. Items that are equal
    in all other columns must have the same features, and collapse to one row per partition of `items`. Their
    combined weight in a partition must stay below 2**31. Weights are not summed across partitions, so a heavily
    duplicated item cannot cause an overflow as the data grows.
    """
    key_cols = items.drop("features").columns
    offsets = sequence(lit(0), greatest(size("features") - 1, lit(0)), lit(len(_LANES)))
    df = items.withColumn("part", spark_partition_id()).withColumn(
        "place", explode_outer(offsets)
    )
    for lane in _LANES:
        feature = get("features", col("place") + lane)
        weight = coalesce(when(feature.isNotNull(), weight_of(feature)), lit(0)).cast(
            "long"
        )
        df = df.withColumns(
            {
                f"hash_{lane}": coalesce(hash_of(feature), lit(0)),
                f"weight_{lane}": weight,
            }
        )

    def vote_sql(lane: int, bit: int) -> str:
        # Sign-extending the bit into a mask is faster than multiplication, which Spark checks for overflow.
        return f"(shiftright(shiftleft(hash_{lane}, {BITS - 1 - bit}), {BITS - 1}) & weight_{lane})"

    def sum_lanes(lane_sql: Callable[[int], str], name: str) -> Column:
        return expr(f"sum({' + '.join(map(lane_sql, _LANES))}) AS {name}")

    def sum_votes(bit: int) -> Column:
        return sum_lanes(
            lambda lane: f"({vote_sql(lane, bit)} | shiftleft({vote_sql(lane, bit + 32)}, 32))",
            f"votes_{bit}",
        )

    copies = count_if(coalesce("place", lit(0)) == 0).alias("copies")
    aggregated = df.groupBy(*key_cols, "part").agg(
        copies, sum_lanes("weight_{}".format, "weight"), *map(sum_votes, range(32))
    )
    # Adding this bias to a counter carries into bit 30 exactly when the counter exceeds half the total weight.
    bias = expr(f"({(1 << 30) - 1} - weight div 2) * {_BOTH_HALVES}")
    bit_exprs = [
        f"shiftleft(shiftright(votes_{bit} + bias, 30) & {_BOTH_HALVES}, {bit})"
        for bit in range(32)
    ]
    output_exprs = (
        "copies",
        "weight div copies AS weight",
        f"{' | '.join(bit_exprs)} AS fingerprint",
    )
    return aggregated.withColumn("bias", bias).selectExpr(*key_cols, *output_exprs)


def distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def bit_ranges(count: int) -> list[range]:
    """Split a fingerprint's bits into `count` ranges of roughly equal width."""
    return [
        range(BITS * index // count, BITS * (index + 1) // count)
        for index in range(count)
    ]


def bit_mask(*ranges: range) -> Column:
    """Return a signed 64-bit mask with the bits in `ranges` set."""
    unsigned = sum(1 << bit for bits in ranges for bit in bits)
    return lit(unsigned - (unsigned >> (BITS - 1) << BITS)).cast("long")
