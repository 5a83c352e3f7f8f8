"""Registry of streaming jobs over the capture feed, built from a warehouse's fact and dimension tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bellwether.sources.stored import DIM, FACT
from bellwether.sources.warehouse import Warehouse
from bellwether.streaming import boards, monitors
from bellwether.streaming.runner import StreamJob


def _build_signals_job(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    boards.seed_signals(warehouse, warehouse.read(FACT))
    return boards.recession_signals(feed)


# Each stream uses a snapshot of the fact and dimension tables taken at startup.
FEED_STREAMS: dict[str, Callable[[DataFrame, Warehouse], StreamJob]] = {
    "clean": lambda feed, _: boards.clean_feed(feed),
    "latest": lambda feed, _: boards.latest_values(feed),
    "signals": _build_signals_job,
    "alerts": lambda feed, warehouse: boards.revision_alerts(
        feed, warehouse.read(FACT)
    ),
    "quality": lambda feed, _: monitors.quality_windows(feed),
    "sessions": lambda feed, _: monitors.capture_sessions(feed),
    "lag": lambda feed, warehouse: monitors.delivery_lag(feed, warehouse.read(DIM)),
}

STREAM_TABLES = (
    boards.CLEAN_FEED,
    boards.LATEST_VALUES,
    boards.SIGNALS,
    boards.ALERTS,
    monitors.QUALITY,
    monitors.SESSIONS,
    monitors.SEEN_CAPTURES,
    monitors.DELIVERY_LAG,
)
