"""Ingest payload files as they arrive in the landing area."""

from pyspark.sql import DataFrame

from bellwether.jobs.load import pending_files, stage_files
from bellwether.jobs.upkeep import tidy_up
from bellwether.operators.upsert import upsert_newest
from bellwether.sources.landing import LandingFolder
from bellwether.sources.stored import FACT
from bellwether.sources.warehouse import Transaction
from bellwether.streaming.runner import StreamJob


def landing_load(landing: LandingFolder, puts_per_batch: int = 1000) -> StreamJob:
    """Build a job that upserts into the fact table, logs each payload's quality once, and reports malformed files.

    Unlike the daily load, the upsert keeps the latest capture, so the result is independent of file arrival order.
    Streaming the files directly would miss any that are overwritten under the same key. Instead, this job streams
    the landing area's arrival records, lists only the days they reference, and loads the unprocessed files.
    """

    def process_batch(transaction: Transaction, arrivals_df: DataFrame) -> None:
        days = [day for (day,) in arrivals_df.distinct().collect()]
        if (files := pending_files(transaction.base, landing, days)) is not None:
            stage_files(transaction, files, upsert_newest)

    return StreamJob(
        FACT, landing.arrivals(puts_per_batch), process_batch, after_batch=tidy_up
    )
