import random
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bellwether.llm import tokens
from bellwether.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    pack_documents,
)
from bellwether.llm.queries import TOKENIZER_FILENAME
from bellwether.llm.tokens import Encoder, ids_to_bytes, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    generate_text,
    collect_records,
)

TOKENIZER_PATH = tokenizer_file(TOKENIZER_FILENAME)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(TOKENIZER_PATH)


def reference_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def window_sizes(chunks: list[dict]) -> list[int]:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert (
            chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
            and chunk["length"] > 0
        )
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    return list(sequence_lengths.values())


FRAGMENTS = st.sampled_from(
    [*"   \n\t\r\u00a0\u2003\u3000\x85\x1c.,!'sé1漢", "the", "'ll", "<|endoftext|>"]
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert list(ENCODER.encode(pa.array(["cut off", *texts])[1:])) == [
        ids_to_bytes(reference_token_ids(text)) for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_under_low_memory_limits(monkeypatch, name):
    monkeypatch.setattr(tokens, "BYTES_PER_STEP", 500)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 4000)
    path = tokenizer_file(name)
    texts = [generate_text(n % 7, 10 * n) for n in range(20)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert list(Encoder(path).encode(pa.array(texts))) == [
        ids_to_bytes(encoding.ids) for encoding in expected
    ]


def test_word_cache_stays_contiguous_across_batches():
    encoder = Encoder(TOKENIZER_PATH)
    words = generate_words("recurring", 400)
    for batch in range(12):
        text = " ".join(random.Random(batch).sample(words, 200))
        assert list(encoder.encode(pa.array([text]))) == [
            ids_to_bytes(reference_token_ids(text))
        ]
    assert [column.num_chunks for column in encoder._known.columns] == [1, 1]


def test_differencing_matches_known_partitions():
    # For the first case, greedy partitioning gives 17 and 13, and the optimal split is 15 and 15.
    assert [total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        16,
        14,
    ]
    assert [total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        11,
        11,
        8,
    ]
    assert partition_by_differencing([], 3) == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=40), st.integers(1, 12))
def test_differencing_assigns_each_item_once_and_balances_bins(lengths, num_bins):
    subsets = partition_by_differencing(lengths, num_bins)
    assert sorted(item for _, items in subsets for item in items) == list(
        range(len(lengths))
    )
    assert len(subsets) == min(num_bins, len(lengths))
    assert all(
        total == sum(lengths[item] for item in items) for total, items in subsets
    )
    assert subsets[0][0] - subsets[-1][0] <= max(lengths)


def test_packing_is_lossless_with_low_padding(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_text(0, 20_000)),
        *((100 + n, generate_text(n, 5 + 37 * n % 900)) for n in range(300)),
    ]
    chunks = collect_records(
        pack_documents(create_documents_df(spark, rows), TOKENIZER_PATH)
    )
    reconstructed = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        key = chunk["row_id"], chunk["doc_id"], chunk["doc_tokens"]
        assert (4 * chunk["start"], 4 * chunk["length"]) == (
            len(reconstructed[key]),
            len(chunk["ids"]),
        )
        reconstructed[key] += chunk["ids"]
    expected = [
        (doc_id, len(ids := [*reference_token_ids(text), 1]), ids_to_bytes(ids))
        for doc_id, text in rows
    ]
    assert Counter((*key[1:], ids) for key, ids in reconstructed.items()) == Counter(
        expected
    )
    sizes = window_sizes(chunks)
    assert max(sizes) <= 2048 and sum(sizes) >= 0.99 * 2048 * (len(sizes) - 3)


@pytest.mark.parametrize("length", [1, 33, 43, 64])
def test_equal_length_documents_are_split_as_needed_to_fill_sequences(spark, length):
    rows = [(n, " a" * (length - 1)) for n in range(1500)]
    sizes = window_sizes(
        collect_records(
            pack_documents(
                create_documents_df(spark, rows, partitions=1),
                TOKENIZER_PATH,
                capacity=64,
            )
        )
    )
    assert max(sizes) <= 64 and sum(sizes) == 1500 * length >= 0.99 * 64 * (
        len(sizes) - 2
    )


def test_packing_is_independent_of_row_order_within_a_partition(spark):
    rows = [(n, generate_text(n, 30 + n)) for n in range(40)]
    forward_df, reversed_df = (
        pack_documents(
            create_documents_df(spark, input_rows, partitions=1), TOKENIZER_PATH, 256
        )
        for input_rows in (rows, rows[::-1])
    )
    assert collect_records(forward_df) == collect_records(reversed_df)


def test_assembled_sequences_are_padded(spark):
    chunks_df = pack_documents(
        create_documents_df(spark, [(1, " a a"), (2, None)], partitions=1),
        TOKENIZER_PATH,
        capacity=6,
        end_id=9,
    )
    (sequence,) = collect_records(
        assemble_sequences(chunks_df, capacity=6, pad_id=70_000)
    )
    (token_id,) = reference_token_ids(" a")
    assert struct.unpack("<6I", sequence["ids"]) == (
        token_id,
        token_id,
        9,
        9,
        70_000,
        70_000,
    )
    assert sequence["lengths"] == [3, 1]
