"""Replay a stored table through a streaming job for backfills or test runs."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import calendar_day
from cardwarden.sources.files import Folder
from cardwarden.sources.scratch import scratch_path
from cardwarden.sources.warehouse import Release, Warehouse
from cardwarden.streaming.sink import StreamJob

NUM_BATCHES = 3

JobFactory = Callable[[DataFrame], StreamJob]


def replay(
    df: DataFrame, batch_id: Column, job_factory: JobFactory, warehouse: Warehouse
) -> Release:
    """Stream ``df`` through a job in ``batch_id`` order and return the final release.

    The job stops after each batch and restarts from its checkpoint for the next one.
    """
    spark = df.sparkSession
    feed_dir = Folder(spark, scratch_path(spark, "feed"))
    df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
        feed_dir / "held"
    )
    feed_dir.make("arrived")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    job = job_factory(reader.parquet(feed_dir / "arrived"))
    job.prepare(warehouse)
    for index, entry in enumerate(feed_dir.entries("held")):
        feed_dir.move(f"held/{entry.name}", feed_dir / f"arrived/{index}")
        job.run(warehouse)
    return warehouse.current()


def batch_by_unit(unit: Column) -> Column:
    """Assign batch IDs by hashing ``unit``, such as a file, so that its rows share a batch."""
    return F.pmod(F.xxhash64(unit), F.lit(NUM_BATCHES))


def batch_round_robin(chunk_size: int = 10) -> Column:
    """Assign batch IDs round-robin to chunks of ``chunk_size`` rows, in arrival order.

    Each batch then contains late-arriving rows and duplicates of rows in other batches.
    """
    return F.floor(F.monotonically_increasing_id() / chunk_size) % NUM_BATCHES


def batch_by_date(date_col: Column, days: Sequence[date]) -> Column:
    """Assign whole days to batches in date order, given all the ``days`` in the data."""
    boundaries = {
        days[len(days) * batch_id // NUM_BATCHES]
        for batch_id in range(1, NUM_BATCHES)
        if days
    }
    return sum(
        (
            F.when(date_col >= calendar_day(boundary), 1).otherwise(0)
            for boundary in boundaries
        ),
        F.lit(0),
    )
