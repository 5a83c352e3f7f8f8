"""Exact deduplication using a Golomb-coded fingerprint exchange (Sanders, Schlag and Müller, 2013).

1. Each partition sorts its text fingerprints, splits them by hash range and sends them Golomb-coded to range owners.
2. Each owner responds to every message with a bitmap of the fingerprints it received more than once.
3. Each partition reads its responses from shared storage. Rows whose bit is unset are unique and never shuffled.
4. The remaining rows, the duplicate candidates, are shuffled and compared byte by byte.

A unique document therefore costs only a few bytes of network traffic, regardless of its length.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from bellwether.llm import golomb
from bellwether.llm.frames import (
    prefix_input_columns,
    input_column,
    materialize,
    restore_input_columns,
)
from bellwether.operators.hot_keys import with_group_totals
from bellwether.session import run_folder

HASHES_PER_OWNER = 4_000_000

_MESSAGE_SCHEMA = "sender long, owner long, count long, code binary"

# Hadoop URI scheme -> Arrow URI scheme, for file systems that tasks can read directly.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3a": "s3", "gs": "gs"}


def _text() -> Column:
    return coalesce(input_column("text"), lit(""))


def build_fingerprint_messages(rows: DataFrame, range_size: int) -> DataFrame:
    """Build one message per `sender` and `owner`, where `owner` is the start of a range of `range_size` hashes."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [batch for batch in batches if batch.num_rows]):
            return
        partition = pa.Table.from_batches(batches)
        distinct, counts = np.unique(
            partition["fingerprint"].to_numpy(), return_counts=True
        )
        # Two copies are enough to detect a duplicate, so a heavily repeated text can't overload its owner.
        sent = np.repeat(distinct, np.minimum(counts, 2))
        owners, starts = np.unique(sent - sent % range_size, return_index=True)
        sender = partition["sender"][0].as_py()
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "sender": sender,
                    "owner": owner,
                    "count": len(chunk),
                    "code": golomb.encode(chunk - owner),
                }
                for owner, chunk in zip(owners.tolist(), np.split(sent, starts[1:]))
            ]
        )

    return rows.select("sender", "fingerprint").mapInArrow(
        encode_partition, _MESSAGE_SCHEMA
    )


def with_duplicate_bitmaps(messages: DataFrame) -> DataFrame:
    """Add a `bitmap` of duplicates to each message. `code` is retained because senders keep no state between jobs."""

    def add_bitmaps(group: pa.Table) -> pa.Table:
        received = [
            golomb.decode(message["code"], message["count"])
            for message in group.to_pylist()
        ]
        _, inverse, counts = np.unique(
            np.concatenate(received), return_inverse=True, return_counts=True
        )
        bitmaps = np.split(
            counts[inverse] > 1, np.cumsum(group["count"].to_numpy())[:-1]
        )
        return group.append_column(
            "bitmap", pa.array([np.packbits(bitmap).tobytes() for bitmap in bitmaps])
        )

    return messages.groupBy("owner").applyInArrow(
        add_bitmaps, f"{_MESSAGE_SCHEMA}, bitmap binary"
    )


def _decode_responses(
    answers: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (sent fingerprints, duplicate fingerprints) for each response."""
    for batch in answers:
        for response in batch.to_pylist():
            sent = (
                golomb.decode(response["code"], response["count"]) + response["owner"]
            )
            yield sent, sent[
                np.unpackbits(
                    np.frombuffer(response["bitmap"], np.uint8), count=len(sent)
                )
                == 1
            ]


def _resolve_arrow_path(answers: DataFrame) -> tuple[FileSystem, str] | None:
    """Return the Arrow file system and directory that store `answers`, or None if Arrow can't access them."""
    scheme, _, path = next(iter(answers.inputFiles()), "").partition(":")
    if scheme not in _ARROW_SCHEMES:
        return None
    try:
        fs, folder = FileSystem.from_uri(
            f"{_ARROW_SCHEMES[scheme]}:{path.rpartition('/sender=')[0]}"
        )
        return (
            (fs, folder)
            if fs.get_file_info(folder).type == FileType.Directory
            else None
        )
    except OSError:
        return None


def _is_candidate_in_partition(fs: FileSystem, folder: str) -> Column:
    """Return a column that flags duplicate candidates, using the responses for each row's partition."""

    def read_responses(path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        exists = fs.get_file_info(path).type == FileType.Directory
        return _decode_responses(
            ds.dataset(path, filesystem=fs).to_batches(use_threads=False)
            if exists
            else []
        )

    @arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @cache
        def load_for_sender(sender: int) -> list[np.ndarray]:
            empty = np.empty(0, np.int64)
            return [
                np.concatenate(parts)
                for parts in zip(
                    (empty, empty), *read_responses(f"{folder}/sender={sender}")
                )
            ]

        for senders, column in batches:
            fingerprints = column.to_numpy()
            sent, duplicates = load_for_sender(senders[0].as_py())
            mask = np.isin(fingerprints, duplicates)
            # Spark may partition the input differently, e.g. after executor loss. If rows moved, check all responses.
            if not np.isin(fingerprints, sent).all():
                for _, duplicates in read_responses(folder):
                    mask |= np.isin(fingerprints, duplicates)
            yield pa.array(mask)

    return is_candidate("sender", "fingerprint")


def _duplicate_fingerprints(
    answers: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, duplicates in _decode_responses(answers):
        yield pa.record_batch({"fingerprint": duplicates})


def _with_candidate_flag(docs: DataFrame, extra_bits: int) -> DataFrame:
    """Prefix the input columns and flag duplicate candidates in `is_suspect`."""
    spark = docs.sparkSession
    n_docs = docs.count()
    n_bits = min(max(n_docs.bit_length() + extra_bits, 1), 62)
    n_owners = max(spark.sparkContext.defaultParallelism, n_docs // HASHES_PER_OWNER)
    fingerprint = shiftrightunsigned(xxhash64(_text()), 64 - n_bits)
    rows = prefix_input_columns(docs).withColumn("fingerprint", fingerprint)

    def with_sender(df: DataFrame) -> DataFrame:
        return df.withColumn("sender", spark_partition_id())

    responses = with_duplicate_bitmaps(
        build_fingerprint_messages(
            with_sender(rows.select("fingerprint")), (1 << n_bits) // n_owners + 1
        )
    )
    path = run_folder(spark, "duplicate_bitmaps")
    responses.repartition("sender").write.partitionBy("sender").parquet(path)
    responses = spark.read.schema(responses.schema).parquet(path)
    if location := _resolve_arrow_path(responses):
        return with_sender(rows).withColumn(
            "is_suspect", _is_candidate_in_partition(*location)
        )
    # Fall back to a join when only Spark can read the shared storage.
    duplicates = responses.mapInArrow(
        _duplicate_fingerprints, "fingerprint long"
    ).distinct()
    joined = rows.join(duplicates.withColumn("found", lit(True)), "fingerprint", "left")
    return joined.withColumn("is_suspect", isnotnull("found"))


def mark_exact_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Add `group_size` (rows with the same text), `keep_id` (the retained row's id) and a `kept` flag to each row.

    Texts are compared byte for byte, with null treated as empty. The row with the largest id is kept, with null ids
    ranked lowest; if rows tie on text and id, exactly one is kept. About one in `2 ** extra_bits` unique rows is a
    false-positive candidate, which adds shuffle cost but does not affect the result.

    `docs` is read three times and should be partitioned the same way each time, so pass a materialised table.
    """
    rows = _with_candidate_flag(docs, extra_bits)
    is_candidate = col("is_suspect")
    doc_id = input_column("doc_id")
    unique = restore_input_columns(
        rows.filter(~is_candidate),
        keep_id=doc_id,
        group_size=lit(1).cast("long"),
        kept=lit(True),
    )

    with_tiebreaker = (
        rows.filter(is_candidate)
        .drop("is_suspect")
        .withColumn("tie", monotonically_increasing_id())
    )
    candidates = materialize(with_tiebreaker, "suspects")
    aggregations = {
        "keeper": (F.max, struct(doc_id.alias("doc_id"), "tie")),
        "size": (F.sum, lit(1)),
    }
    groups = with_group_totals(
        candidates.withColumn("text", _text()), ["text"], "tie", **aggregations
    )
    is_kept = col("tie") == col("keeper.tie")
    return unique.union(
        restore_input_columns(
            groups, keep_id=col("keeper.doc_id"), group_size=col("size"), kept=is_kept
        )
    )


def drop_exact_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Deduplicate by text, returning the rows that `mark_exact_duplicates` keeps with their original columns."""
    marked = mark_exact_duplicates(
        prefix_input_columns(docs, doc_id=col("doc_id"), text=col("text")), extra_bits
    )
    return restore_input_columns(marked.filter("kept"))
