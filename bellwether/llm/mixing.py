"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks. Built-in functions only.

Each source's documents are concatenated in seeded random order, repeated once per epoch, and split into blocks.
The mix's blocks are allocated to sources by highest quotient, giving each shard an integer quota per source. The
seed then selects a contiguous block range for each quota, so only documents at the range boundaries are split.

A source is never sorted in a single task: its seeded order is range-partitioned into cells, and only the per-cell
totals are combined. Steps that span all sources operate on just one or a few rows per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from bellwether.llm.columns import (
    WORD,
    count_matches,
    extract_matches,
    named_struct,
    array_sum,
    text_or_empty,
)
from bellwether.llm.frames import (
    prefix_input_columns,
    input_column,
    materialize,
    restore_input_columns,
)
from bellwether.session import shuffle_partitions

CELLS_PER_PARTITION = 8

# A source-to-weight mapping, or a weight expression evaluated on a DataFrame with one row per `source`.
Weights = Mapping[str | None, float] | Column


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a mix. `share` is the output size as a fraction of the corpus."""

    share: float = 1.0
    max_epochs: int = 3
    shards: int = 8
    block_words: int = 32
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError(
                "need a share of at least 0, and at least one epoch, shard and word per block"
            )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit(list(weights))[source_index % len(weights)]


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Column):
        return weights
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def _exclusive_cumsum(column: str, order: Window) -> Column:
    return F.sum(column).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def compute_source_targets(
    sources: DataFrame, weights: Weights, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Add a `target` word count to a DataFrame of `source` and `source_size`.

    Targets are proportional to weight and capped at `max_epochs` times the source size. Any shortfall is
    redistributed by weight (water-filling). Sources saturate in order of limit / weight, so each prefix of that
    order gives a candidate level for the remaining sources, and the highest level is the correct one.
    """
    weight = col("weight")
    limit = col("limit")
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(try_divide(limit, weight), "source")
    remaining_words = mix.share * F.sum("source_size").over(
        global_window
    ) - _exclusive_cumsum("limit", saturation_order)
    remaining_weight = F.sum(weight).over(global_window) - _exclusive_cumsum(
        "weight", saturation_order
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn(
            "weight", greatest(_source_weight(weights).cast("double"), lit(0.0))
        )
        .withColumn(
            "limit", when(weight > 0, mix.max_epochs * col("source_size")).otherwise(0)
        )
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .select(*sources.columns, least(limit, weight * level).alias("target"))
    )


def allocate_shard_quotas(
    targets: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return the `quota` of blocks for each source in `targets` and each `shard`.

    A source's n-th block has the quotient target / (2n - 1). Shards are filled in turn by descending quotient, with
    ties broken by source. To avoid enumerating every block, rounding allocates all but about three per source up
    to each shard boundary, and only those are ranked.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    target = col("target")
    block_budget = col("house")
    num_sources = col("rivals")
    total = col("total")

    def rounded_share(blocks: Column) -> Column:
        return greatest(floor(try_divide(target, total) * blocks + 0.5), lit(0))

    quotient_order = shard_window.orderBy(
        (target / (2 * col("block") - 1)).desc(), col("source").asc_nulls_last()
    )
    preallocated_blocks = F.sum(
        when(col("block") == col("settled") + 1, col("settled"))
    ).over(shard_window)
    cumulative_quotas = (
        targets.withColumns(
            {
                "total": F.sum(target).over(global_window),
                "rivals": count("*").over(global_window),
            }
        )
        .withColumn("shard", explode(sequence(lit(0), lit(mix.shards - 1))))
        .repartition("shard")
        .withColumn(
            "house",
            expr(
                f"floor(total / {mix.block_words} + 0.5) * (shard + 1) div {mix.shards}"
            ),
        )
        .withColumn("settled", rounded_share(block_budget - num_sources))
        .withColumn(
            "block",
            explode(
                sequence(
                    col("settled") + 1, rounded_share(block_budget + num_sources) + 1
                )
            ),
        )
        .withColumn(
            "is_won",
            row_number().over(quotient_order) <= block_budget - preallocated_blocks,
        )
        .groupBy(*targets.columns, "shard")
        .agg((F.max("settled") + count_if("is_won")).alias("blocks"))
    )
    previous_blocks = lag("blocks", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return cumulative_quotas.select(
        *targets.columns, "shard", (col("blocks") - previous_blocks).alias("quota")
    )


def _source_sample_ranges(quotas: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute each source's `draws`: the word ranges sampled for each shard and epoch."""
    seeded_order = Window.partitionBy("source").orderBy(
        xxhash64(lit(mix.seed), "source", "shard"), "shard"
    )
    start = col("first_block") * mix.block_words - col("epoch") * col("source_size")
    end = least(start + col("quota") * mix.block_words, col("source_size"))
    span = named_struct(
        epoch=col("epoch"), start=greatest(start, lit(0)), end=end, shard=col("shard")
    )
    return (
        quotas.withColumn("first_block", _exclusive_cumsum("quota", seeded_order))
        .withColumn("epoch", explode(sequence(lit(0), lit(mix.max_epochs - 1))))
        .groupBy(struct("source").alias("origin"), "source_size", "target")
        .agg(sort_array(collect_list(when(span.start < span.end, span))).alias("draws"))
    )


def _clip_sample_ranges(offset: Column, size: Column) -> Column:
    """Clip `draws` to the `size` words starting at `offset`, returning ranges relative to that offset."""

    def clip(span: Column) -> Column:
        start = greatest(span.start - offset, lit(0))
        end = least(span.end - offset, size)
        return span.withField("start", start).withField("end", end)

    return F.filter(transform("draws", clip), lambda span: span.start < span.end)


def _sampling_columns(mix: MixConfig) -> dict[str, Column]:
    # Wrapping `source` in a struct makes it a null-safe join key.
    sort_key = xxhash64(lit(mix.seed), "doc_id", "text")
    return {
        "origin": struct("source"),
        "size": count_matches(text_or_empty(), WORD),
        "lot": sort_key,
    }


def _with_sample_ranges(df: DataFrame, weights: Weights, mix: MixConfig) -> DataFrame:
    cell_bits = (CELLS_PER_PARTITION * shuffle_partitions(df.sparkSession)).bit_length()
    df = df.withColumn("cell", shiftright("lot", 64 - cell_bits))
    cells = materialize(
        df.groupBy("origin", "cell").agg(F.sum("size").alias("words")), "source_cells"
    )
    sources = cells.groupBy("origin.source").agg(F.sum("words").alias("source_size"))
    source_ranges = _source_sample_ranges(
        allocate_shard_quotas(compute_source_targets(sources, weights, mix), mix), mix
    )
    cell_ranges = (
        cells.withColumn(
            "offset",
            _exclusive_cumsum("words", Window.partitionBy("origin").orderBy("cell")),
        )
        .join(source_ranges, "origin")
        .select(
            "origin",
            "cell",
            "source_size",
            "target",
            _clip_sample_ranges(col("offset"), col("words")).alias("draws"),
        )
    )
    return (
        df.join(cell_ranges, ["origin", "cell"])
        .withColumn(
            "offset",
            _exclusive_cumsum(
                "size", Window.partitionBy("origin", "cell").orderBy("lot", "size")
            ),
        )
        .withColumn("draws", _clip_sample_ranges(col("offset"), col("size")))
    )


def plan_mix(
    docs: DataFrame, weights: Weights, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the sampling plan for every row of `docs` without shuffling text. Requires a `source` column.

    Returns `doc_id`, `source`, `size` (the document's word count), `source_size`, the source's `target`, `taken`
    (words sampled, including repeats) and `draws`: (`epoch`, `start`, `end`, `shard`) ranges of word offsets in the
    document. Each source meets its target to within about one block, and no document contributes more than
    `max_epochs` times its size.

    Null is treated as a separate source. Sources without a positive weight contribute nothing, nor do texts that are
    null or have no words. Duplicate rows count separately. The result depends on the seed but not on partitioning.
    """
    doc_stats = docs.select(
        "doc_id",
        *(column.alias(name) for name, column in _sampling_columns(mix).items()),
    )
    sampled_words = array_sum(col("draws"), lambda span: span.end - span.start).alias(
        "taken"
    )
    plan = _with_sample_ranges(doc_stats, weights, mix)
    return plan.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words,
        "draws",
    )


def mix_documents(
    docs: DataFrame, weights: Weights, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row of `docs` per range in `plan_mix`, with `shard`, `epoch` and the sampled words as `text`."""
    sampled = _with_sample_ranges(
        prefix_input_columns(docs, **_sampling_columns(mix)), weights, mix
    ).select("*", inline("draws"))
    text = input_column("text")
    start = col("start")
    length = col("end") - col("start")
    excerpt = array_join(
        F.slice(
            extract_matches(text, rf"{WORD}\s*"),
            (start + 1).cast("int"),
            length.cast("int"),
        ),
        "",
    )
    return restore_input_columns(
        sampled,
        "shard",
        "epoch",
        text=when(length == col("size"), text).otherwise(excerpt),
    )
