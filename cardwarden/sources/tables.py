"""Read access to a consistent snapshot of named Parquet tables."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from cardwarden.functions.times import is_on_days
from cardwarden.operators.frames import create_literal_df, union_by_name
from cardwarden.schemas import (
    DIMENSIONS,
    FACT_TRANSACTIONS,
    INITIAL_WATERMARK,
    META_LOADING,
    OPERATIONS,
    PUBLISHED_TABLES,
    Dimension,
    Table,
)
from cardwarden.sources.files import Folder

EXPORT_SUFFIX = ".parquet"


@dataclass(frozen=True)
class Location:
    """A table's storage location: an export, warehouse-managed folders, or both.

    Each folder is ``<table>/<write>``, followed by all of the table's partition levels.
    """

    folders: tuple[str, ...] = ()
    export: str | None = None

    def outermost(self) -> "Location":
        """Collapse the folders to their top-level partitions, leaving fewer paths to list."""
        return Location(tuple(sorted(set(map(outermost, self.folders)))), self.export)


def outermost(folder: str) -> str:
    """Return the path of a folder's top-level partition."""
    return "/".join(folder.split("/")[:3])


class Watermark(NamedTuple):
    """A table's load watermark, as stored in ``meta_loading``."""

    dbname: str
    last_update: datetime


@dataclass(frozen=True)
class Histories:
    """The four SCD Type 2 dimension tables."""

    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
    terminals: DataFrame


class Tables:
    """Reads tables using their declared schemas and exposes their load watermarks.

    Stored files are immutable, so ``known_marks`` can safely cache watermarks by location.
    """

    def __init__(
        self,
        root: Folder,
        locations: dict[str, Location],
        known_marks: dict[Location, dict[str, Watermark]],
    ):
        self.spark = root.spark
        self.root = root
        self.locations = locations
        self.known_marks = known_marks

    def has(self, table: Table) -> bool:
        return table.name in self.locations

    def location(self, table: Table) -> Location:
        if not self.has(table):
            raise LookupError(f"there is no table {table.name} in {self.root.path}")
        return self.locations[table.name]

    def read(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Read a table. A ``predicate`` on partition columns enables partition pruning."""
        return self.read_from(self.location(table).outermost(), table, predicate)

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the given days of a day-partitioned table without listing other partitions."""
        day_filter = is_on_days(table.partitions[-1].source, days)
        return self.read_from(self.location_of_days(table, days), table, day_filter)

    def location_of_days(self, table: Table, days: Collection[date]) -> Location:
        """Prune a day-partitioned table's location to the paths that may contain ``days``."""
        location = self.location(table)
        suffixes = tuple(f"/day={day}" for day in days)
        folders = tuple(
            folder for folder in location.folders if folder.endswith(suffixes)
        )
        return Location(folders, location.export)

    def read_from(
        self, location: Location, table: Table, predicate: Column | None = None
    ) -> DataFrame:
        """Read the table's rows stored at ``location``, optionally filtered by ``predicate``."""
        dfs = []
        if location.folders:
            dfs.append(self._read_folders(table, location.folders))
        if location.export or not dfs:
            export_df = self._read_export(table, location.export)
            dfs.append(export_df.withColumns(table.partition_values()))
        df = union_by_name(dfs)
        return (df if predicate is None else df.filter(predicate)).selectExpr(
            *table.columns
        )

    def facts(self, days: Collection[date] | None = None) -> DataFrame:
        """Read card transactions for ``days`` (default: all), without the lineage columns."""
        table = FACT_TRANSACTIONS
        df = self.read(table) if days is None else self.read_days(table, days)
        return df.selectExpr(*OPERATIONS.columns)

    def histories(self) -> Histories:
        return Histories(*(self.read(dimension.history) for dimension in DIMENSIONS))

    def register_views(self) -> None:
        """Register the published tables as temp views, all pinned to this snapshot."""
        for table in filter(self.has, PUBLISHED_TABLES):
            self.read(table).createOrReplaceTempView(table.name)

    def source(self, dimension: Dimension) -> DataFrame:
        """Read a dimension's source table using the warehouse's column names."""
        return self.read(dimension.source).toDF(*dimension.staging.columns)

    @property
    def marks(self) -> dict[str, Watermark]:
        """All watermarks in ``meta_loading``, keyed by table name."""
        location = self.location(META_LOADING)
        if location not in self.known_marks:
            rows = self.read(META_LOADING).collect()
            self.known_marks[location] = {
                name: Watermark(*values) for name, *values in rows
            }
        return self.known_marks[location]

    def mark(self, table: Table) -> datetime:
        """Return a table's watermark: the timestamp up to which it has been loaded."""
        return (
            self.marks[table.name].last_update
            if table.name in self.marks
            else INITIAL_WATERMARK
        )

    @property
    def report_day(self) -> date:
        """The reporting date, which is the date of the latest loaded transaction."""
        return self.mark(FACT_TRANSACTIONS).date()

    def _read_folders(self, table: Table, folders: Iterable[str]) -> DataFrame:
        partition_ddl = "".join(
            f", {partition.name} {partition.type}" for partition in table.partitions
        )
        reader = self.spark.read.schema(table.schema + partition_ddl)
        paths = (self.root / folder for folder in folders)
        return reader.option("basePath", self.root / table.name).parquet(*paths)

    def _read_export(self, table: Table, path: str | None) -> DataFrame:
        if path is None:
            return create_literal_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(path)


def open_exports(spark: SparkSession, folder: str) -> Tables:
    """Open a folder of exports containing one ``<table>.parquet`` file or folder per table."""
    root = Folder(spark, folder)
    names = (
        entry.name for entry in root.entries() if entry.name.endswith(EXPORT_SUFFIX)
    )
    locations = {
        name.removesuffix(EXPORT_SUFFIX): Location(export=root / name) for name in names
    }
    return Tables(root, locations, {})
