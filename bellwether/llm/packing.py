"""Pack tokenized documents into training windows by multiway differencing (Karmarkar and Karp, 1982).

Long documents are first split into full windows. The remainder is added to a pool of pieces from the same
partition, and each pool is packed into windows of nearly equal length. Tokens are never shuffled, and each task
holds only one batch of texts and one pool in memory at a time.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bellwether.llm.columns import text_or_empty
from bellwether.llm.tokens import ID_BYTES, Encoder, ids_to_bytes

POOL_PIECES = 512
WINDOWS_PER_BATCH = 512

_INT_COLUMNS = (
    "doc_id",
    "row_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


class _Piece(NamedTuple):
    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "_Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : end * ID_BYTES]
        )


def partition_by_differencing(
    lengths: list[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `num_windows` subsets with nearly equal sums.

    Each item starts as its own partition, with empty subsets omitted. The two most imbalanced partitions are
    repeatedly merged, pairing the largest subset of one with the smallest of the other, until one remains.

    Returns (sum, item indices) tuples in descending order of sum.
    """
    # For fast sorting, each subset is encoded as one integer: sum * num_items + representative item index.
    num_items = len(lengths)
    members = [[item] for item in range(num_items)]
    heap = [
        (-length, item, [length * num_items + item])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        left_split = num_windows - len(right)
        right_split = num_windows - len(left)
        merged = left[:left_split] + right[:right_split]
        for left_subset, right_subset in zip(
            left[left_split:], reversed(right[right_split:])
        ):
            members[left_subset % num_items] += members[right_subset % num_items]
            merged.append(left_subset + right_subset - right_subset % num_items)
        merged.sort(reverse=True)
        min_sum = merged[-1] // num_items if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_sum - merged[0] // num_items, tiebreaker, merged))
    return [
        (subset // num_items, members[subset % num_items])
        for *_, subsets in heap
        for subset in subsets
    ]


def _pack_pool(
    pool: list[_Piece], capacity: int, max_padding: float
) -> list[list[_Piece]]:
    """Pack a pool, adding windows until none overflows. If that needs too much padding, split pieces and retry."""
    total_tokens = sum(piece.length for piece in pool)
    while pool:
        lengths = [piece.length for piece in pool]
        num_windows = math.ceil(total_tokens / capacity)
        max_windows = math.ceil(total_tokens / capacity / (1 - max_padding))
        overflows_by_attempt = []
        while num_windows <= max_windows:
            subsets = partition_by_differencing(lengths, num_windows)
            overflows_by_attempt.append(
                [
                    (total - capacity, items)
                    for total, items in subsets
                    if total > capacity
                ]
            )
            if not overflows_by_attempt[-1]:
                return [[pool[item] for item in items] for _, items in subsets]
            num_windows += math.ceil(
                sum(excess for excess, _ in overflows_by_attempt[-1]) / capacity
            )
        # Split off the overflow from the attempt with the fewest windows, giving differencing the sizes it lacked.
        for excess, items in overflows_by_attempt[0]:
            item = max(items, key=lengths.__getitem__)
            if lengths[item] == 1:
                item = lengths.index(max(lengths))
            piece, lengths[item] = pool[item], max(lengths[item] - excess, 1)
            if piece.length > 1:
                pool[item] = piece.part(0, lengths[item])
                pool.append(piece.part(lengths[item], piece.length))
    return []


def _iter_packed_windows(
    documents: Iterable[_Piece], capacity: int, max_padding: float
) -> Iterator[list[_Piece]]:
    pool: list[_Piece] = []
    for document in documents:
        for start in range(0, document.length, capacity):
            piece = document.part(start, start + capacity)
            if piece.length == capacity:
                yield [piece]
            else:
                pool.append(piece)
        if len(pool) >= POOL_PIECES:
            yield from _pack_pool(pool, capacity, max_padding)
            pool = []
    yield from _pack_pool(pool, capacity, max_padding)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and pack the token ids into windows of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `row_id` (which distinguishes duplicate rows), `doc_tokens`, the piece's
    `start` in its document, its `length`, the window's `sequence_id`, the `offset` in that window, and `ids` as
    little-endian unsigned 32-bit integers. Each token belongs to exactly one piece. Padding per pool is at most the
    `max_padding` fraction plus one window; lower values split more documents.

    Null text is treated as empty and yields only `end_id`. Duplicate rows are packed separately, null ids are
    preserved, and other columns are ignored. A partition's windows depend on its rows but not on their order, so
    task retries are deterministic. Sequence ids are unique but not consecutive.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "need a positive capacity and a padding share from 0 to below 1"
        )
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    eos_bytes = ids_to_bytes([end_id])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = None

        def tokenize_documents() -> Iterator[_Piece]:
            nonlocal sequence_ids
            for batch in batches:
                keys = zip(batch["doc_id"].to_pylist(), batch["row_id"].to_pylist())
                for (doc_id, row_id), ids in zip(
                    keys, encoder.value.encode(batch["text"])
                ):
                    # Start at the partition's first row id so that sequence ids are unique across partitions.
                    sequence_ids = sequence_ids or count(row_id)
                    yield _Piece(
                        doc_id, row_id, len(ids) // ID_BYTES + 1, 0, ids + eos_bytes
                    )

        windows = _iter_packed_windows(tokenize_documents(), capacity, max_padding)
        while window_batch := list(islice(windows, WINDOWS_PER_BATCH)):
            rows = []
            for window, sequence_id in zip(window_batch, sequence_ids):
                offset = 0
                for piece in window:
                    rows.append(
                        (*piece[:-1], piece.length, sequence_id, offset, piece.ids)
                    )
                    offset += piece.length
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)

    texts = docs.select("doc_id", text_or_empty().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.withColumn("row_id", monotonically_increasing_id()).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: `sequence_id`, `ids` padded to `capacity`, and the piece `lengths` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    windows = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, capacity * ID_BYTES, lit(ids_to_bytes([pad_id]))
    )
    return windows.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )
