"""Build training sequences from raw documents: quality filtering, exact and near deduplication, mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve
their input columns. The first stage drops null texts and texts under twenty words. Null IDs and sources pass
through every stage, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from bellwether.llm.exact_dedup import drop_exact_duplicates
from bellwether.llm.frames import (
    prefix_input_columns,
    materialize,
    restore_input_columns,
)
from bellwether.llm.mixing import MixConfig, round_robin_weights, mix_documents
from bellwether.llm.near_dedup import drop_near_duplicates
from bellwether.llm.packing import pack_documents
from bellwether.llm.quality import clean_documents
from bellwether.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILENAME, piece_manifest
from bellwether.llm.tables import read_corpus
from bellwether.llm.tokens import tokenizer_file


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, too repetitive or mostly low quality."""
    return _recompute_n_chars(clean_documents(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest ID per group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. A document appears up to three times, and one per source may be truncated."""
    prefixed_df = prefix_input_columns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    mixed_df = mix_documents(
        prefixed_df, round_robin_weights(SOURCE_WEIGHTS), MixConfig(shards=1)
    )
    return _recompute_n_chars(restore_input_columns(mixed_df, "text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 2,048-token windows. Return one row per piece with its token `ids`."""
    return piece_manifest(
        pack_documents(docs, tokenizer_file(TOKENIZER_FILENAME)), "row_id", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output in the shared folder."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
