"""Ingestion: turn recorded provider responses into landed payloads and run summaries.

The requests themselves are made elsewhere. A failed request is just an input row, so it cannot abort a run.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from bellwether.functions import keys
from bellwether.functions.dates import utc_day, format_utc_timestamp
from bellwether.operators.hot_keys import with_group_totals
from bellwether.operators.upsert import first_per_key
from bellwether.schemas import FACT_KEY
from bellwether.session import cached, checkpoint
from bellwether.sources.documents import parse_responses
from bellwether.sources.landing import LandingFolder

# Start date and row limit of the provider request for each series.
WINDOW_START = date(2020, 1, 1)
WINDOW_ROWS = 100

UNREADABLE = "unreadable response"

PAYLOAD_COLUMNS = (
    "series_id",
    "series_name",
    "captured_date",
    "captured_ts",
    "record_count",
    "observations",
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestTotals:
    """Counts of the files written by an ingestion."""

    payload_files: int
    summary_files: int


def request_window(
    fact: DataFrame, start: date = WINDOW_START, max_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Return each series' latest `max_rows` observations since `start`; `recency` is 1 for the latest."""
    recent = fact.filter(col("observation_date") >= start).select(*FACT_KEY, "value")
    latest = first_per_key(recent, ["series_id"], [desc("observation_date")], max_rows)
    return latest.withColumnRenamed("place", "recency")


def _to_json(*fields: Column | str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def build_payloads(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build payloads from captures (`series_id`, `captured_ts`, `observations`), serialised in `payload_json`."""
    formatted_columns = {
        "captured_date": col("captured_date").cast("string"),
        "captured_ts": format_utc_timestamp("captured_ts"),
    }
    payload_json = _to_json(
        *[
            formatted_columns.get(name, col(name)).alias(name)
            for name in PAYLOAD_COLUMNS
        ]
    )
    return (
        captures.join(catalog, "series_id", "left")
        .withColumns(
            {
                "captured_date": utc_day("captured_ts"),
                "record_count": size("observations"),
            }
        )
        .select(*PAYLOAD_COLUMNS, payload_json.alias("payload_json"))
    )


def payload_files(parsed_responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one file per series and UTC day from the latest successful response in the `parse_responses` output."""
    successes = parsed_responses.filter("succeeded").withColumn(
        "day", utc_day("run_ts")
    )
    latest = first_per_key(
        successes, ["series_id", "day"], [desc("run_ts"), desc("request_id")]
    )
    payloads = build_payloads(
        latest.select("series_id", col("run_ts").alias("captured_ts"), "observations"),
        catalog,
    )
    object_key = keys.payload_key(col("series_id"), col("captured_date"))
    return payloads.select(object_key, "captured_ts", "payload_json").toDF(
        "object_key", "landed_ts", "body"
    )


def build_run_summaries(parsed_responses: DataFrame) -> DataFrame:
    """Build one row per run with request counts and the successful and failed series in request order.

    A summary is one document, so it must fit in a task. Only short entries are collected, never response bodies.
    """
    succeeded = col("succeeded")
    success_entry = struct(
        "series_id",
        lit("success").alias("status"),
        size("observations").alias("records"),
        keys.payload_key(col("series_id"), col("run_date")).alias("s3_key"),
    )
    failure_entry = struct(
        "series_id", coalesce("error_text", lit(UNREADABLE)).alias("error")
    )

    def collect_in_request_order(condition: Column, entry: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("request_id", entry.alias("entry"))))
        )["entry"]

    return (
        parsed_responses.withColumn("run_date", utc_day("run_ts"))
        .groupBy("run_ts", "run_date")
        .agg(
            count("*").cast("int").alias("total_series"),
            count_if(succeeded).cast("int").alias("successful"),
            count_if(~succeeded).cast("int").alias("failed"),
            collect_in_request_order(succeeded, success_entry).alias("series_results"),
            collect_in_request_order(~succeeded, failure_entry).alias("failed_series"),
        )
    )


def build_summary_files(summaries: DataFrame) -> DataFrame:
    """Build one JSON file per run summary, keyed under the folder for its run date."""
    body = _to_json(
        col("run_date").cast("string").alias("pipeline_run_date"),
        format_utc_timestamp("run_ts").alias("pipeline_run_ts"),
        *summaries.drop("run_ts", "run_date").columns,
    )
    return summaries.select(
        keys.summary_key(col("run_ts")).alias("object_key"), body.alias("body")
    )


def ingest(
    responses: DataFrame, catalog: DataFrame, landing: LandingFolder
) -> IngestTotals:
    """Write payloads and run summaries to the landing area, overwriting only files with the same key.

    Summaries are written last so that they never reference a payload that has not landed.
    """
    with cached(parse_responses(responses)) as parsed_responses:
        payload_count = landing.put(payload_files(parsed_responses, catalog))
        summary_count = landing.put(
            build_summary_files(build_run_summaries(parsed_responses))
        )
    _log.info("landed %d payloads and %d run summaries", payload_count, summary_count)
    return IngestTotals(payload_count, summary_count)


def get_run_days(responses: DataFrame) -> list[date]:
    """Return the sorted dates of the folders that `ingest` writes to."""
    return sorted(
        day for (day,) in responses.select(utc_day("run_ts")).distinct().collect()
    )


def find_series_to_retry(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return tracked series whose last request failed or that were never requested, with failure statistics."""
    # Checkpoint to parse the bodies only once: the request statuses are used twice and are much smaller.
    statuses = checkpoint(parse_responses(responses).drop("observations"))
    succeeded = col("succeeded")
    request_order = struct("run_ts", "request_id")
    last_success = col("last_success")
    request_stats = (
        with_group_totals(
            statuses,
            ["series_id"],
            "request_id",
            last_success=(F.max, when(succeeded, request_order)),
        )
        .groupBy("series_id")
        .agg(
            count("*").alias("attempts"),
            count_if(~succeeded).alias("failures"),
            count_if(last_success.isNull() | (request_order > last_success)).alias(
                "failures_in_a_row"
            ),
            F.max(last_success.run_ts).alias("last_success_ts"),
            max_by("http_status", request_order).alias("last_http_status"),
            max_by("error_text", request_order).alias("last_error_text"),
        )
    )
    return (
        catalog.select("series_id")
        .join(request_stats, "series_id", "left")
        .fillna(0, ["attempts", "failures", "failures_in_a_row"])
        .filter((col("attempts") == 0) | (col("failures_in_a_row") > 0))
    )
