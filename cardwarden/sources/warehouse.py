"""Atomic commits across multiple Parquet tables.

Parquet has no transactions, so nothing is modified in place. A job stages new folders in a
*draft*, then publishes a numbered *release*: a small manifest that lists the folders of every
table. Readers see only releases, so a failed job exposes no partial writes, and every earlier
release stays readable. ::

    <root>/releases/00000007.json
    <root>/<table>/write=<id>/<partition>=<value>/part-*.parquet
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import suppress
from dataclasses import asdict
from datetime import date, datetime
from hashlib import sha256
from itertools import islice
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwarden.operators.frames import create_literal_df, union_by_name
from cardwarden.schemas import (
    DELIVERY_PARTITION,
    INITIAL_WATERMARK,
    META_LOADING,
    WAREHOUSE_TABLES,
    Table,
)
from cardwarden.sources.files import Folder
from cardwarden.sources.scratch import scratch_path
from cardwarden.sources.tables import (
    Location,
    Watermark,
    Tables,
    open_exports,
    outermost,
)

DATABASE_NAME = "dwh"

_RELEASES_FOLDER = "releases"


class ConcurrentPublishError(RuntimeError):
    """Another job changed the same table first. Nothing was committed, so retrying is safe."""


class Release(Tables):
    """A published point-in-time snapshot of the warehouse.

    ``notes`` holds each job's progress metadata. It carries over to later releases and is
    committed atomically with the data, so the two stay consistent. ``origin`` is the publishing
    job's commit metadata for this release only.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        number: int,
        locations: dict[str, Location],
        notes: dict | None = None,
        origin: dict | None = None,
    ):
        super().__init__(warehouse.root, dict(locations), warehouse.known_marks)
        self.warehouse = warehouse
        self.number = number
        self.notes = dict(notes or {})
        self.origin = origin or {}

    def stored_days(self, table: Table, min_folders: int = 1) -> list[date]:
        """List days with at least ``min_folders`` folders. Day must be the top-level partition."""
        folder_counts = Counter(
            map(_first_partition_value, self.location(table).folders)
        )
        return sorted(
            date.fromisoformat(day)
            for day in folder_counts
            if folder_counts[day] >= min_folders
        )

    def location_of_days(self, table: Table, days: Collection[date]) -> Location:
        """Prune to ``days``, also skipping an adopted export known to contain none of them."""
        location = super().location_of_days(table, days)
        export_days = self.notes.get(_export_metadata_key(location))
        if export_days is not None and set(export_days).isdisjoint(map(str, days)):
            return Location(location.folders)
        return location

    def read_apart_from(self, other: "Release", table: Table) -> DataFrame:
        """Read the table's files not shared with ``other``. Only these can hold changed rows."""
        location = self.location(table)
        other_location = other.location(table)
        folders = tuple(sorted(set(location.folders) - set(other_location.folders)))
        export = None if location.export == other_location.export else location.export
        return self.read_from(Location(folders, export).outermost(), table)

    def version_of(self, *tables: Table) -> str:
        """Return a hash that changes when any of the tables does, to detect stale derived data."""
        return sha256(
            repr([self.location(table) for table in tables]).encode()
        ).hexdigest()

    def draft(self) -> "Draft":
        """Start a draft based on this release."""
        return Draft(self)


class Draft(Release):
    """An uncommitted release. It reads its own writes; threads may write different tables."""

    def __init__(self, base: Release):
        super().__init__(base.warehouse, base.number + 1, base.locations, base.notes)
        self.base = base
        self._new_marks: dict[str, Watermark] = {}

    @property
    def marks(self) -> dict[str, Watermark]:
        return self.base.marks | self._new_marks

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not exist."""
        for table in tables:
            self.locations.setdefault(table.name, Location())

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace all of a table's rows."""
        self.locations[table.name] = Location(self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self.replace_partitions(table, df, [])

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partition_values: Iterable,
        gather: bool = True,
    ) -> None:
        """Drop the top-level partitions matching ``partition_values``, then append ``df``.

        An adopted export has no partition folders to drop, so it is rewritten once. It belongs to
        no delivery, so replacing delivery partitions leaves it untouched. With ``gather=False``,
        rows are not rebalanced by day first, and each task writes one file per day in its data.
        """
        location = self.locations.get(table.name, Location())
        export = location.export
        dropped_values = {str(value) for value in partition_values}
        if export and dropped_values and table.partitions[0] != DELIVERY_PARTITION:
            partition_col = F.col(table.partitions[0].name).cast("string")
            is_retained = partition_col.isNull() | ~partition_col.isin(*dropped_values)
            export, df = None, union_by_name(
                [self.read_from(Location((), export), table, is_retained), df]
            )
        retained_paths = tuple(
            path
            for path in location.folders
            if _first_partition_value(path) not in dropped_values
        )
        self.locations[table.name] = Location(
            retained_paths + self._write(table, df, gather), export
        )

    def take_out(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Drop any top-level partition or export containing rows matched by ``filter_fn``.

        Returns all the dropped rows so the caller can re-append those it wants to retain. Other
        partitions are not rewritten. ``filter_fn`` must only filter its input.
        """
        partition_path = F.regexp_extract(
            F.input_file_name(), f"{table.name}/write=[^/]+/[^/]+", 0
        )
        matched_df = filter_fn(
            self.read(table).withColumn("_partition", partition_path)
        )
        matched_paths = {
            path for (path,) in matched_df.select("_partition").distinct().collect()
        }
        location = self.location(table)
        export_matched = "" in matched_paths
        retained_paths = tuple(
            path for path in location.folders if outermost(path) not in matched_paths
        )
        self.locations[table.name] = Location(
            retained_paths, None if export_matched else location.export
        )
        dropped_location = Location(
            tuple(matched_paths - {""}), location.export if export_matched else None
        )
        return self.read_from(dropped_location, table)

    def restore(self, table: Table, release: Release) -> None:
        """Roll back a table and its watermark to an earlier release."""
        self.locations[table.name] = release.location(table)
        if table.name in self.marks:
            self._set_mark(table, release.mark(table))

    def advance_mark(self, table: Table, new_watermark: datetime | None) -> None:
        """Advance a table's watermark. It never decreases; an empty batch leaves it unchanged."""
        watermark = self.mark(table)
        self._set_mark(table, max(watermark, new_watermark or watermark))

    def note_export_days(self, table: Table) -> None:
        """Scan an adopted export once to record its days, as it has no partition folders."""
        location = Location((), self.location(table).export)
        if location.export and _export_metadata_key(location) not in self.notes:
            day_col = F.to_date(table.partitions[-1].source).alias("day")
            days_df = (
                self.read_from(location, table)
                .select(day_col)
                .distinct()
                .selectExpr("string(day)")
            )
            self.notes[_export_metadata_key(location)] = sorted(
                day for (day,) in days_df.collect() if day
            )

    def fork(self) -> "Draft":
        """Return an independent copy of this draft. Neither sees the other's later writes."""
        forked = Draft(self.base)
        forked.locations, forked.notes = dict(self.locations), dict(self.notes)
        forked._new_marks = dict(self._new_marks)
        return forked

    def rebase(self, latest: Release) -> None:
        """Rebase onto a newer release, with the same conflict rules as :meth:`publish`."""
        self._new_marks = _three_way_merge(self.base.marks, self.marks, latest.marks)
        self.locations = _three_way_merge(
            self.base.locations, self.locations, latest.locations
        )
        self.notes = _three_way_merge(self.base.notes, self.notes, latest.notes)
        self.base = latest

    def publish(self, **origin: str) -> Release:
        """Atomically commit all table writes, watermarks and notes.

        Concurrent commits are merged, so streaming jobs and the daily batch can share a warehouse.
        A conflict occurs only when both jobs changed the same table, watermark or note.
        """
        while True:
            latest = self.warehouse.current()
            locations = _three_way_merge(
                self.base.locations, self.locations, latest.locations
            )
            notes = _three_way_merge(self.base.notes, self.notes, latest.notes)
            if self._new_marks and self.marks != self.base.marks:
                watermarks = _three_way_merge(self.base.marks, self.marks, latest.marks)
                locations[META_LOADING.name] = self._write_marks(watermarks)
            with suppress(FileExistsError):
                return _write_release(
                    Release(self.warehouse, latest.number + 1, locations, notes, origin)
                )

    def _set_mark(self, table: Table, last_update: datetime) -> None:
        watermark = self.marks.get(
            table.name, Watermark(DATABASE_NAME, INITIAL_WATERMARK)
        )
        self._new_marks[table.name] = watermark._replace(last_update=last_update)

    def _write_marks(self, watermarks: dict[str, Watermark]) -> Location:
        rows = [(name, *watermark) for name, watermark in watermarks.items()]
        df = create_literal_df(self.spark, rows, META_LOADING.schema).coalesce(1)
        location = Location(self._write(META_LOADING, df))
        self.known_marks[location] = watermarks
        return location

    def _write(
        self, table: Table, df: DataFrame, gather: bool = True
    ) -> tuple[str, ...]:
        """Write ``df`` to a new folder and return its leaf partitions, or the folder if none."""
        folders = [f"{table.name}/write=r{self.number}-{uuid4().hex}"]
        partition_cols = table.partition_values()
        df = df.selectExpr(*table.columns).to(StructType.fromDDL(table.schema))
        df = df.withColumns(partition_cols)
        if gather and "day" in partition_cols:
            # Avoid small files: otherwise each task writes one for every day it has late rows for.
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(self.root / folders[0])
        for _ in partition_cols:
            folders = [
                f"{path}/{name}"
                for path in folders
                for name, _ in self.root.entries(path)
            ]
        return tuple(folders)


class Warehouse:
    """A folder of releases. Release 0 is the implicit initial state, with all tables empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Folder(spark, folder)
        self.known_marks: dict[Location, dict[str, Watermark]] = {}
        names = (entry.name for entry in self.root.entries(_RELEASES_FOLDER))
        self._newest_seen = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def current(self) -> Release:
        """Return the latest release published by any job."""
        number = self._newest_seen
        while self.root.has(_release_file(number + 1)):
            number += 1
        self._newest_seen = number
        return self._open(number)

    def releases(self) -> Iterator[Release]:
        """Yield all retained releases, newest first."""
        for number in range(self.current().number, -1, -1):
            if number and not self.root.has(_release_file(number)):
                return
            yield self._open(number)

    def draft(self) -> Draft:
        return self.current().draft()

    def adopt(self, exports: Tables) -> Release:
        """Bootstrap from an existing warehouse's exported tables without copying them."""
        locations = {
            table.name: exports.locations.get(table.name, Location())
            for table in WAREHOUSE_TABLES
        }
        self.known_marks = exports.known_marks
        return _write_release(Release(self, 1, locations))

    def expired_paths(self, keep: int) -> list[str]:
        """List the manifests, then the folders, used only by releases before the latest ``keep``.

        Nothing is deleted here. Once these paths are deleted, reloads cannot use those releases.
        """
        if keep < 1:
            raise ValueError("the current release must be kept")
        releases = self.releases()
        retained_folders = {
            folder
            for release in islice(releases, keep)
            for folder in _referenced_folders(release)
        }
        expired_manifests, expired_folders = [], set()
        for release in (release for release in releases if release.number):
            expired_manifests.append(_release_file(release.number))
            expired_folders |= _referenced_folders(release) - retained_folders
        return [
            self.root / path for path in (*expired_manifests, *sorted(expired_folders))
        ]

    def _open(self, number: int) -> Release:
        if number == 0:
            return Release(
                self, 0, {table.name: Location() for table in WAREHOUSE_TABLES}
            )
        manifest = json.loads(self.root.first_line(_release_file(number)))
        locations = {
            name: Location(tuple(location["folders"]), location["export"])
            for name, location in manifest["tables"].items()
        }
        return Release(self, number, locations, manifest["notes"], manifest["origin"])


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the current release if ``folder`` is a warehouse, otherwise its exported tables."""
    release = Warehouse(spark, folder).current()
    return release if release.number else open_exports(spark, folder)


def create_sandbox_warehouse(exports: Tables) -> Warehouse:
    """Create a temporary warehouse over exported tables, to run a job without modifying them."""
    warehouse = Warehouse(exports.spark, scratch_path(exports.spark, "warehouse"))
    warehouse.adopt(exports)
    return warehouse


def _release_file(number: int) -> str:
    return f"{_RELEASES_FOLDER}/{number:08d}.json"


def _export_metadata_key(location: Location) -> str:
    return f"days in {location.export}"


def _write_release(release: Release) -> Release:
    """Write the release manifest. Raises ``FileExistsError`` if its number is already in use."""
    tables = {name: asdict(location) for name, location in release.locations.items()}
    manifest_json = json.dumps(
        {"origin": release.origin, "notes": release.notes, "tables": tables}
    )
    release.root.create(_release_file(release.number), manifest_json)
    return release


def _three_way_merge(base: dict, ours: dict, theirs: dict) -> dict:
    """Merge our changes since ``base`` into ``theirs``. Raise if both changed the same key."""
    changes = {name: value for name, value in ours.items() if value != base.get(name)}
    if conflicts := [name for name in changes if theirs.get(name) != base.get(name)]:
        raise ConcurrentPublishError(f"another job has changed {', '.join(conflicts)}")
    return theirs | changes


def _referenced_folders(release: Release) -> set[str]:
    return {
        folder for location in release.locations.values() for folder in location.folders
    }


def _first_partition_value(folder: str) -> str | None:
    """Return a folder's first partition value. Days, states and labels are written unescaped."""
    _table, _write, *partitions = folder.split("/")
    return partitions[0].partition("=")[2] if partitions else None
