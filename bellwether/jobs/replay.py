"""Replay recorded files and responses in arrival order, interleaved with loads, to simulate a live deployment."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from bellwether.jobs.ingest import payload_files
from bellwether.jobs.load import catch_up
from bellwether.operators.upsert import first_per_key
from bellwether.sources.documents import parse_responses
from bellwether.sources.landing import LandingFolder
from bellwether.sources.warehouse import Warehouse


def _between(ts_column: str, start: datetime | None, end: datetime | None) -> Column:
    return (col(ts_column) >= start if start else lit(True)) & (
        col(ts_column) < end if end else lit(True)
    )


def replay_arrivals(
    files: DataFrame,
    responses: DataFrame,
    catalog: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    load_times: Sequence[datetime],
) -> list[int]:
    """Land files and responses, running an incremental load at each of `load_times` and once at the end.

    A load sees only data that arrived strictly before it. Later arrivals overwrite files with the same key, and
    responses take precedence over files on timestamp ties. Returns the warehouse version after each load.
    """
    versions = []
    for start, end in zip([None, *load_times], [*load_times, None]):
        landed_files = files.filter(_between("landed_ts", start, end)).withColumn(
            "is_response", lit(False)
        )
        response_files = payload_files(
            parse_responses(responses.filter(_between("run_ts", start, end))), catalog
        )
        arrivals = landed_files.unionByName(
            response_files.withColumn("is_response", lit(True))
        )
        landing.put(
            first_per_key(
                arrivals, ["object_key"], [desc("landed_ts"), desc("is_response")]
            )
        )
        catch_up(warehouse, landing, record_effects=True)
        versions.append(warehouse.snapshot().version)
    return versions
