import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bellwether.llm import queries
from bellwether.llm.frames import materialize
from bellwether.llm.tables import read_corpus
from bellwether.llm.tokens import ids_to_bytes
from bellwether.plain_sql import plain_sql
from tests.helpers import arrow_table, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, collect_records, split_words
from tests.llm.test_packing import reference_token_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The token is a fake credential used only for testing.
SAMPLE_TEXT = (
    'É token = "9f14a7029c8514dfe98aba92898d323168e199da". MIT License, CC BY-SA.'
)


def write_documents(directory, rows) -> str:
    full_rows = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    pq.write_table(arrow_table(full_rows, SCHEMA), directory / "documents.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def sample_dir(tmp_path_factory) -> str:
    return write_documents(
        tmp_path_factory.mktemp("sample"), [(1, SAMPLE_TEXT, "a"), (2, None, None)]
    )


def run_query_sorted(query, spark, data_dir) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in collect_records(query(spark, data_dir))
    )


def test_report_digests_are_computed_from_actual_outputs(spark, sample_dir):
    pattern_spans = "assign:2:51,hex:11:51"
    assert run_query_sorted(queries.secret_spans, spark, sample_dir) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},random:11:51",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    assert run_query_sorted(queries.license_labels, spark, sample_dir) == [
        (1, 8, 2, 3, 5, "cc-by,mit", "cc-by,cc-by-sa,mit", 5 / 8),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    assert run_query_sorted(queries.document_shards, spark, sample_dir) == [
        (
            1,
            len(SAMPLE_TEXT) + 2,
            zlib.crc32(SAMPLE_TEXT.encode()),
            "bytes",
            3,
            0,
            None,
        ),
        (2, 1, 0, "bytes", 7, 0, None),
    ]
    token_bytes = ids_to_bytes([*reference_token_ids(SAMPLE_TEXT), 1])
    assert run_query_sorted(queries.packed_sequences, spark, sample_dir) == [
        (
            1,
            0,
            len(token_bytes) // 4,
            zlib.crc32(token_bytes),
            len(token_bytes) // 4,
            0,
            0,
        ),
        (2, 0, 1, zlib.crc32(ids_to_bytes([1])), 1, 0, len(token_bytes) // 4),
    ]
    assert run_query_sorted(queries.near_duplicates, spark, sample_dir)[1] == (
        2,
        "0" * 16,
        2,
    )


def test_exact_duplicates_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(plain_sql("exact_duplicates")))
    assert_same_rows(queries.exact_duplicates(spark, small_dir), expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [
        (100 + n, generate_text(n, 200), "b" if n % 2 else None) for n in range(20)
    ]
    dirty_rows = [
        (200, "BUY!! NOW!! " + generate_text("junk", 60, 60).replace(" ", "!! "), "b"),
        (201, clean_rows[0][1] + "\nAll rights reserved.", None),
        (202, clean_rows[1][1].upper(), "b"),
        (None, generate_text("nameless", 200), "b"),
        clean_rows[2],
    ]
    data_dir = write_documents(
        tmp_path, [*clean_rows, *dirty_rows, *((*row, "a") for row in EDGE_CASE_ROWS)]
    )
    docs_df = read_corpus(spark, data_dir)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_corpus(spark, data_dir).dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs[name] = collect_records(docs_df)

    ids_by_stage = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert ids_by_stage["quality_rules"] == Counter(
        [*range(100, 120), 201, 202, None, 102]
    )
    assert ids_by_stage["exact_dedup"] == Counter([*range(101, 120), 201, 202, None])
    assert ids_by_stage["simhash_near_dedup"] == Counter([*range(101, 120), 201, None])
    word_counts = Counter()
    for row in stage_outputs["mix_sources"]:
        word_counts[row["source"]] += len(split_words(row["text"]))
        assert row["n_chars"] == len(row["text"])
    assert abs(word_counts["b"] - 3000) <= 32 and abs(word_counts[None] - 1200) <= 32
    total_tokens = sum(
        len(reference_token_ids(row["text"])) + 1
        for row in stage_outputs["mix_sources"]
    )
    assert sum(chunk["length"] for chunk in stage_outputs["packing"]) == total_tokens
    assert (
        sum(
            chunk["length"]
            for chunk in collect_records(corpus_pipeline.run(spark, data_dir))
        )
        == total_tokens
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_records(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []
    )
