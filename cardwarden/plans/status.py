"""Table statistics for a release and differences between releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import timestamp_literal
from cardwarden.functions.versions import is_open
from cardwarden.operators.frames import union_by_name
from cardwarden.schemas import DELETED, HISTORY_TABLES, WATERMARKED_TABLES, Table
from cardwarden.sources.tables import Tables
from cardwarden.sources.warehouse import Release


def table_sizes(catalog: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count and watermark, plus open and open deleted version counts."""

    def build_metrics(table: Table) -> list[Column]:
        columns = [
            F.lit(table.name).alias("tablename"),
            F.count("*").alias("row_count"),
        ]
        if table in HISTORY_TABLES:
            is_deleted = F.col("deleted_flg") == DELETED
            columns.append(F.count_if(is_open()).alias("open_rows"))
            columns.append(
                F.count_if(is_open() & is_deleted).alias("open_deleted_rows")
            )
        if table in WATERMARKED_TABLES:
            columns.append(timestamp_literal(catalog.mark(table)).alias("last_update"))
        return columns

    return union_by_name(
        catalog.read(table).agg(*build_metrics(table)) for table in tables
    )


def table_changes(
    before: Release, after: Release, tables: Sequence[Table]
) -> DataFrame:
    """Compare two releases and return removed and added row counts and watermarks per table."""

    def diff_table(table: Table) -> DataFrame:
        signed_df = union_by_name(
            [
                before.read_apart_from(after, table).withColumn("_sign", F.lit(-1)),
                after.read_apart_from(before, table).withColumn("_sign", F.lit(1)),
            ]
        )
        delta = F.col("surplus")
        watermarks = [
            release.mark(table) if table in WATERMARKED_TABLES else None
            for release in (before, after)
        ]
        return (
            signed_df.groupBy(*table.columns)
            .agg(F.sum("_sign").alias("surplus"))
            .agg(
                F.lit(table.name).alias("tablename"),
                F.coalesce(F.sum(F.when(delta < 0, -delta)), F.lit(0)).alias(
                    "removed_rows"
                ),
                F.coalesce(F.sum(F.when(delta > 0, delta)), F.lit(0)).alias(
                    "added_rows"
                ),
                timestamp_literal(watermarks[0]).alias("old_mark"),
                timestamp_literal(watermarks[1]).alias("last_update"),
            )
        )

    return union_by_name(map(diff_table, tables))
