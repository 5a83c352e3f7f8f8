"""Predefined queries over the `documents` table in a data directory, one per corpus operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from bellwether.llm.columns import text_or_empty
from bellwether.llm.exact_dedup import mark_exact_duplicates
from bellwether.llm.license_scan import find_licenses
from bellwether.llm.line_dedup import dedup_lines
from bellwether.llm.mixing import round_robin_weights, plan_mix
from bellwether.llm.near_dedup import near_duplicate_groups
from bellwether.llm.packing import pack_documents
from bellwether.llm.quality import METRIC_COLUMNS, assess_quality
from bellwether.llm.secret_scan import RANDOM, SECRET_PATTERNS, find_secrets
from bellwether.llm.sharding import write_shards
from bellwether.llm.tables import read_corpus
from bellwether.llm.tokens import tokenizer_file
from bellwether.session import run_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's source range and sequence position, with a checksum of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the piece manifest."""
    return piece_manifest(
        pack_documents(read_corpus(spark, data_dir), tokenizer_file(TOKENIZER_FILENAME))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    cleaned = dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    removed = col("removed_lines")
    line_numbers = array_join(removed.cast("array<string>"), ",").alias("removed_lines")
    return cleaned.select(
        "doc_id", "text", size(removed).cast("long").alias("n_removed"), line_numbers
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filter."""
    removed_count = size("removed_lines").cast("long").alias("n_removed_lines")
    assessed = assess_quality(read_corpus(spark, data_dir).select("doc_id", "text"))
    return assessed.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", removed_count, "lost_share"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document with source weights 5, 2, 1, 5, and so on."""
    plan = plan_mix(read_corpus(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS))
    shards = array_join(col("draws.shard").cast("array<string>"), ",").alias("shards")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of likely credentials in each document, detected by pattern or by randomness."""
    secrets = col("secrets")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(secrets, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = _format_spans(F.filter(secrets, lambda span: span.kind != RANDOM))
    return find_secrets(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(pattern_spans, 256).alias("base_sha256"),
        _format_spans(secrets).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards of roughly equal byte size and return a manifest of the output."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return write_shards(docs, SHARDS, run_folder(spark, "shards")).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained document id and the size of each document's exact-duplicate group."""
    marked = mark_exact_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and group, linking documents within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _format_labels(matches: Column) -> Column:
    return array_join(sort_array(array_distinct(matches.label)), ",")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the fraction of its words they cover."""
    name_matches = F.filter("licenses", lambda match: match.is_name)
    return find_licenses(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.start).alias("first_word"),
        array_max(name_matches.start).alias("last_word"),
        _format_labels(name_matches).alias("base_labels"),
        _format_labels(col("licenses")).alias("labels"),
        col("license_share").alias("score"),
    )
