"""Temporary tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardwarden.sources.files import Folder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_lock = Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scratch folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder on shared storage.

    The scratch folder is created on first use and deleted when the application ends.
    """
    return f"{_scoped_folder.get() or _application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created in this block on exit. Meant for long-running jobs."""
    with Folder(spark, _application_folder(spark)).temporary("scope") as path:
        token = _scoped_folder.set(path)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates the lineage, so losing an executor reruns one task rather than every earlier
    iteration. Unlike a checkpoint, the table is columnar and has a known size.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    shared_path = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_path)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = Folder(spark, shared_path).make_temporary(
                "cardwarden"
            )
        return _application_folders[cache_key]
