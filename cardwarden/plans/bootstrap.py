"""Initial load of the warehouse from the source system."""

from functools import partial

from pyspark.sql import functions as F

from cardwarden.ingest.marks import source_mark
from cardwarden.operators.versioning import to_open_versions
from cardwarden.schemas import WATERMARKED_TABLES, SOURCE_DIMENSIONS, Dimension
from cardwarden.session import run_concurrently
from cardwarden.sources.database import SourceSystem
from cardwarden.sources.warehouse import Draft, Release, Warehouse


def bootstrap(warehouse: Warehouse, system: SourceSystem) -> Release:
    """Create all tables and watermarks, loading each source row as its key's first version.

    Watermarks are advanced to the loaded data, so the first daily run doesn't ingest it again.
    An existing warehouse is left unchanged.
    """
    if warehouse.exists():
        return warehouse.current()
    draft = warehouse.draft()
    for table in WATERMARKED_TABLES:
        draft.advance_mark(table, None)
    run_concurrently(
        draft.spark,
        *(
            partial(_load_dimension, draft, system, dimension)
            for dimension in SOURCE_DIMENSIONS
        )
    )
    return draft.publish()


def _load_dimension(draft: Draft, system: SourceSystem, dimension: Dimension) -> None:
    """Load versions and the watermark from one staged snapshot, as a live source keeps changing."""
    draft.overwrite(dimension.staging, system.source(dimension))
    staged_df = draft.read(dimension.staging)
    draft.overwrite(
        dimension.history, to_open_versions(staged_df, dimension, F.col("create_dt"))
    )
    draft.advance_mark(dimension.history, source_mark(staged_df))
