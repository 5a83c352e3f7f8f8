"""Encode text as token ids inside Spark tasks.

A byte-level tokenizer never merges across words, and most words recur. Each batch is therefore split into words,
and only those missing from the worker's LRU cache are tokenized, which is several times faster.
"""

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_BYTES = 4

# These limits cap a worker's memory use beyond the batch itself. They never affect the output.
BYTES_PER_STEP = 3 << 20
MAX_REMEMBERED_BYTES = 16 << 20

_WORDS_PER_CALL = 512
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a large string or binary array and its value offsets, including the final end offset."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 texts can be split without changing byte-level pre-tokenization."""
    before = data[:-1]
    after = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    # Split before a space that starts a word. Multi-byte whitespace has a lead byte of C2 or E1 to E3.
    is_boundary[:-2] = (
        (before == ord(" "))
        & (after > ord(" "))
        & (after != 0xC2)
        & ((after < 0xE1) | (after > 0xE3))
    )
    is_boundary[text_offsets - 1] = False
    # Split before a newline that follows a visible character, and between a lowercase letter and a period or comma.
    is_boundary[1:-1] |= (
        (after == ord("\n")) & (before > ord(" ")) & (before <= ord("~"))
    )
    is_boundary[1:-1] |= (
        ((after == ord(".")) | (after == ord(",")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A `tokenizers` wrapper that reads the definition on the driver and builds the tokenizer lazily on first use."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._is_plain_byte_level = (
            config["normalizer"] is None
            and (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
                model.get("type"),
            )
            == ("ByteLevel", True, "BPE")
            and not (
                pre_tokenizer["add_prefix_space"]
                or model["continuing_subword_prefix"]
                or model["end_of_word_suffix"]
            )
            and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
            and all(
                re.fullmatch(r"(?a)[\w<|>/]+", t["content"])
                and not (t["lstrip"] or t["rstrip"])
                for t in added_tokens
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _tokenised(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding in batches and recovering word boundaries from token lengths."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches), "<u4"
        )
        offsets = (
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]),
                _get_data_and_offsets(words)[1],
                side="right",
            )
            * ID_BYTES
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words` from the LRU cache, tokenizing and caching any misses."""
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        miss_indices = np.setdiff1d(
            np.arange(len(words)), word_indices[is_hit], assume_unique=True
        )
        new_words = words.take(miss_indices)
        new_entries = pa.table(
            [new_words, self._tokenised(new_words)], schema=_WORD_CACHE_SCHEMA
        )
        # Both filters preserve their input's chunks, so without combining them the chunk count would double per call.
        cache = pa.concat_tables(
            [self._known.filter(is_hit), new_entries, self._known.filter(~is_hit)]
        ).combine_chunks()
        self._known = cache.slice(
            0,
            cache.num_rows
            * MAX_REMEMBERED_BYTES
            // max(cache.nbytes, MAX_REMEMBERED_BYTES),
        )
        return (
            cache["ids"][: len(words)]
            .take(np.argsort(np.concatenate([word_indices[is_hit], miss_indices])))
            .combine_chunks()
        )

    def _by_words(self, texts: pa.Array) -> Iterator[bytes]:
        data, text_offsets = _get_data_and_offsets(texts.cast(pa.large_string()))
        word_offsets = _word_bounds(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, id_offsets = _get_data_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids[start:end].tobytes()
            for start, end in pairwise(
                id_offsets[np.searchsorted(word_offsets, text_offsets)]
            )
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids as little-endian uint32 bytes, without truncating or adding special tokens."""
        if not self._is_plain_byte_level:
            yield from (
                ids_to_bytes(
                    self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                )
                for text in texts
            )
            return
        _, starts = np.unique(
            np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_PER_STEP,
            return_index=True,
        )
        for start, end in pairwise([*starts, len(texts)]):
            yield from self._by_words(texts[start:end])
            # Python workers are reused across tasks and would otherwise hold this memory during later jobs.
            pa.default_memory_pool().release_unused()
