"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardwarden.schemas import Table
from cardwarden.sources.scratch import short_lived_scratch
from cardwarden.sources.warehouse import Draft, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its output tables, and the function that writes each micro-batch.

    Each micro-batch is committed as one release that records its batch ID, so a batch that Spark
    replays after a crash is detected and skipped. The checkpoint is stored under the warehouse
    root, so the checkpoint and the data can only be retained or lost together.
    """

    name: str
    stream: DataFrame
    store: Callable[[Draft, DataFrame], None]
    tables: tuple[Table, ...] = ()
    output_mode: str = "append"

    def prepare(self, warehouse: Warehouse) -> None:
        """Publish any missing output tables as empty, so readers can query them immediately."""
        release = warehouse.current()
        if not all(map(release.has, self.tables)):
            draft = release.draft()
            draft.create(*self.tables)
            draft.publish()

    def run(self, warehouse: Warehouse, interval: str | None = None) -> None:
        """Process available data and stop, or keep running at an ``interval`` like "1 minute"."""
        self.prepare(warehouse)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", warehouse.root / f"streams/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_id: self.publish(warehouse, batch_df, batch_id)
            )
        )
        writer.trigger(**trigger).start().awaitTermination()

    def publish(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch as a new release, unless it has already been committed."""
        note_key = f"stream {self.name}"
        release = warehouse.current()
        if batch_id <= release.notes.get(note_key, -1):
            # Force evaluation: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = release.draft()
        with short_lived_scratch(warehouse.spark):
            self.store(draft, batch_df)
        draft.notes[note_key] = batch_id
        draft.publish()
