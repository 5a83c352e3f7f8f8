"""Write a stream to the warehouse with exactly-once semantics.

Spark replays the batch that was in progress when a job stopped. To make replays idempotent, each batch ID is
committed atomically with its rows, and a batch whose ID is already committed is skipped.

These streams use no watermarks, because captures that arrive weeks late must still be processed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bellwether.sources.warehouse import Table, Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each micro-batch. Consumers read the `output` table."""

    output: Table
    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    after_batch: Callable[[Warehouse], None] = lambda _: None

    @property
    def name(self) -> str:
        return f"stream_{self.output.name}"

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every `interval` if given; otherwise process available data and stop."""
        checkpoint_dir = f"_streams/{self.name}"
        last_batch_id = warehouse.snapshot().progress.get(self.name)
        if last_batch_id is not None and not warehouse.root.exists(
            f"{checkpoint_dir}/offsets/{last_batch_id}"
        ):
            raise RuntimeError(
                f"{warehouse.root / checkpoint_dir} lacks committed batches; resuming would repeat or lose rows"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(partial(self._commit_batch, warehouse))
            .option("checkpointLocation", warehouse.root / checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(warehouse).awaitTermination()
        return warehouse.read(self.output)

    def _commit_batch(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        transaction = warehouse.begin()
        if batch_id == transaction.base.progress.get(self.name):
            return
        self.apply(transaction, batch_df)
        transaction.progress[self.name] = batch_id
        transaction.commit()
        self.after_batch(warehouse)
