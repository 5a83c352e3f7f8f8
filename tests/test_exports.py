"""Tests for the export jobs, reading their output files back without Spark."""

import csv
import json
from datetime import date, datetime

import pyarrow.parquet as pq

from bellwether.analytics.resampling import pivot_year_by_month
from bellwether.jobs import exports
from bellwether.jobs.dimension import merge_catalog
from bellwether.sources.stored import DIM, import_tables
from bellwether.sources.tables import read_table, read_tables
from tests.helpers import (
    assert_same_rows,
    make_fact_df,
    to_sorted_rows,
    run_reference_sql,
)


def test_quarantine_table_preserves_raw_text_of_rejected_rows(spark, odd_dir, tmp_path):
    exports.split_feed(
        read_table(spark, odd_dir, "raw_observations"), str(tmp_path / "checked")
    )
    clean, quarantine = (
        pq.read_table(tmp_path / f"checked/table={name}")
        for name in ("clean", "quarantine")
    )
    feed_pdf = run_reference_sql(odd_dir, "checked_feed", "series_id")
    rejected_pdf = feed_pdf[feed_pdf.value.isna() | feed_pdf.observation_date.isna()]
    assert set(clean["status"].to_pylist()) == {"ok"}
    assert (clean.num_rows, quarantine.num_rows) == (
        len(feed_pdf) - len(rejected_pdf),
        len(rejected_pdf),
    )
    quarantined_texts = set(
        to_sorted_rows(quarantine.select(["date_text", "value_text"]))
    )
    assert quarantined_texts == set(
        zip(rejected_pdf.date_text, rejected_pdf.value_text)
    )


def test_exported_payloads_round_trip_through_json(spark, odd_dir, tmp_path):
    feed_df, catalog_df = read_tables(
        spark, odd_dir, "raw_observations", "series_catalog"
    )
    payloads = (
        exports.export_payloads(feed_df, catalog_df, str(tmp_path / "out"))
        .toArrow()
        .to_pylist()
    )
    written = [
        (path.parent.name, line)
        for path in tmp_path.glob("out/*/part-*")
        for line in path.open()
    ]
    assert sorted(written) == sorted(
        (f"day={row['captured_date']}", row["payload_json"] + "\n") for row in payloads
    )
    for row in payloads:
        parsed = json.loads(row.pop("payload_json"))
        parsed["captured_date"] = date.fromisoformat(parsed["captured_date"])
        parsed["captured_ts"] = datetime.fromisoformat(parsed["captured_ts"])
        assert parsed == row


def test_compaction_writes_one_file_per_date_partition(spark, odd_dir, tmp_path):
    exports.compact_landing(
        read_table(spark, odd_dir, "landing_files").repartition(5),
        str(tmp_path / "out"),
    )
    partitions = sorted(path.parent.name for path in tmp_path.glob("out/*/*.parquet"))
    assert partitions == [
        "folder_date=2025-06-30",
        "folder_date=2025-07-01",
        "folder_date=2025-07-03",
    ]


def test_pivot_table_exports_as_standard_csv(spark, tmp_path):
    series_id = ' a,"b" '
    exports.export_csv(
        pivot_year_by_month(make_fact_df(spark, **{series_id: [0.1, None, 0]})),
        str(tmp_path / "out"),
    )
    (row,) = (
        row
        for path in tmp_path.glob("out/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    )
    non_empty_fields = {name: text for name, text in row.items() if text}
    assert non_empty_fields == {
        "series_id": series_id,
        "obs_year": "2020",
        "m01": "0.1",
        "m03": "0.0",
        "months_present": "2",
    }
    assert len(row) == 15


def test_merge_catalog_is_idempotent(spark, warehouse, odd_dir):
    dim_df, catalog_df = read_tables(spark, odd_dir, "dim_series", "series_catalog")
    import_tables(warehouse, {DIM: dim_df})
    first_merge_df = merge_catalog(warehouse, catalog_df)
    assert_same_rows(warehouse.read(DIM), first_merge_df.drop("action"))
    assert (
        merge_catalog(warehouse, catalog_df).filter("action <> 'unchanged'").isEmpty()
    )
    assert_same_rows(warehouse.read(DIM), first_merge_df.drop("action"))
