"""The landing folder for daily input files, and the archive for processed files."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.file_names import parse_file_day, folder_label
from cardwarden.operators.frames import create_literal_df, union_by_name
from cardwarden.schemas import FILE_KINDS, FileKind
from cardwarden.session import run_concurrently
from cardwarden.sources import delimited
from cardwarden.sources.files import FolderEntry, Folder
from cardwarden.sources.scratch import scratch_path

BACKUP_SUFFIX = ".backup"
_WATCHED_SUFFIXES = (".txt", ".csv")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """One logical input file: either a single file or a folder of part files."""

    kind: FileKind
    folder: Folder
    entry: FolderEntry

    @property
    def path(self) -> str:
        return self.folder / self.entry.name

    @property
    def name(self) -> str:
        """The original file name, or its folder label for a multipart delivery."""
        name = self.entry.name.removesuffix(BACKUP_SUFFIX)
        return name.rpartition("@")[2] if self.entry.is_folder else name

    @property
    def day(self) -> date | None:
        return parse_file_day(self.name)

    def header(self) -> tuple[str, ...]:
        """Return the header's column names, or an empty tuple if the file is empty."""
        name, is_folder = self.entry
        files = (
            [f"{name}/{part}" for part, _ in self.folder.entries(name)]
            if is_folder
            else [name]
        )
        line = self.folder.first_line(files[0]) if files else None
        return () if line is None else delimited.parse_header(line)

    def move_to(self, target: Folder, suffix: str = "") -> None:
        self.folder.move(self.entry.name, target / (self.entry.name + suffix))


class Inbox:
    """A landing folder. Each file name gives the kind (its prefix) and the date (its digits)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.archive_folder = Folder(spark, self.folder / "archive")

    def waiting(self) -> list[Delivery]:
        """List the pending deliveries in the inbox, ignoring ``.backup`` files."""
        deliveries = _list_deliveries(self.folder)
        return [
            delivery
            for delivery in deliveries
            if not delivery.entry.name.endswith(BACKUP_SUFFIX)
        ]

    def archived(self) -> list[Delivery]:
        return _list_deliveries(self.archive_folder)

    def archive(self, deliveries: Iterable[Delivery]) -> None:
        """Move processed deliveries to the archive as ``<name>.backup``.

        A file whose name is already archived is a redelivery and is left for manual review.
        """
        for delivery in deliveries:
            try:
                delivery.move_to(self.archive_folder, BACKUP_SUFFIX)
            except FileExistsError:
                log.warning(
                    "%s was loaded before and stays in the inbox", delivery.name
                )

    def land(self, kind: FileKind, lines: DataFrame) -> None:
        """Write raw lines to the inbox as one delivery per ``file_name``.

        Tasks write to a hidden staging folder, then each delivery is published with one rename.
        """
        staging_dir = f"_landing-{uuid4().hex}"
        labelled_df = lines.select(*kind.raw.columns, folder_label().alias("label"))
        delimited.write_parts(labelled_df, kind, self.folder / staging_dir, "label")
        for entry in self.folder.entries(staging_dir):
            label = entry.name.removeprefix("label=")
            name = label if label.startswith(kind.prefix) else f"{kind.prefix}@{label}"
            self.folder.move(f"{staging_dir}/{entry.name}", self.folder / name)

    def watchable(self, kind: FileKind) -> list[Delivery]:
        """List the pending deliveries that :meth:`watch` reads, and validate their headers.

        A stream uses one schema for all its files, so a different column order is an error.
        """
        deliveries = [
            delivery
            for delivery in filter_by_kind(kind, self.waiting())
            if delivery.entry.is_folder or delivery.name.endswith(_WATCHED_SUFFIXES)
        ]
        for (is_multipart, header), paths in _group_by_header(deliveries).items():
            lineage_cols = delimited.LINEAGE_COLUMNS if is_multipart else ()
            if delimited.map_header_to_fields(kind, header, lineage_cols) != (
                *lineage_cols,
                *kind.fields,
            ):
                raise delimited.InvalidHeaderError(
                    f"{paths} need the columns {kind.fields} in order"
                )
        return deliveries

    def watch(self, kind: FileKind, files_per_batch: int) -> DataFrame:
        """Stream incoming lines. Pass each micro-batch through :func:`number_batch_lines`."""
        pattern = self.folder / f"{kind.prefix}*"
        is_backup = F.col("_metadata.file_path").rlike(rf"\{BACKUP_SUFFIX}/[^/]*$")

        def create_reader(glob_filter: str):
            # By default, Spark skips files more than a week older than the newest one it has seen.
            return self.spark.readStream.options(
                pathGlobFilter=glob_filter,
                maxFilesPerTrigger=files_per_batch,
                maxFileAge="36500d",
            )

        single_file_glob = f"{kind.prefix}*{{{','.join(_WATCHED_SUFFIXES)}}}"
        single_file_df = delimited.scan_files(create_reader(single_file_glob), pattern)
        multipart_df = delimited.scan_parts(
            create_reader("part-*"), kind, pattern, kind.raw.columns
        )
        return union_by_name([multipart_df.filter(~is_backup), single_file_df])


def trial_inbox(spark: SparkSession, lines: Mapping[FileKind, DataFrame]) -> Inbox:
    """Create a temporary inbox and write the given raw lines to it as files."""
    inbox = Inbox(spark, scratch_path(spark, "inbox"))
    run_concurrently(
        spark, *(partial(inbox.land, kind, df) for kind, df in lines.items())
    )
    return inbox


def number_batch_lines(batch: DataFrame, kind: FileKind) -> DataFrame:
    """Return a micro-batch from :meth:`Inbox.watch` with a line number on every row."""
    single_file_df = batch.filter(F.col("_block").isNotNull())
    multipart_df = batch.filter(F.col("_block").isNull()).select(*kind.raw.columns)
    if single_file_df.isEmpty():
        return multipart_df
    return union_by_name(
        [multipart_df, delimited.split_lines(single_file_df, kind, kind.fields)]
    )


def read_lines(
    spark: SparkSession, kind: FileKind, deliveries: Iterable[Delivery]
) -> DataFrame:
    """Read raw lines from the deliveries of the given kind, with every field as a string."""
    original_file_name = F.regexp_replace("file_name", rf"\{BACKUP_SUFFIX}$", "")

    def read_group(
        is_multipart: bool, header: Sequence[str], paths: list[str]
    ) -> DataFrame:
        if is_multipart:
            return delimited.scan_parts(spark.read, kind, paths, header)
        lines = delimited.split_lines(
            delimited.scan_files(spark.read, paths), kind, header
        )
        return lines.withColumn("file_name", original_file_name)

    dfs = [
        read_group(*key, paths)
        for key, paths in _group_by_header(filter_by_kind(kind, deliveries)).items()
    ]
    return union_by_name(dfs or [create_literal_df(spark, [], kind.raw.schema)])


def filter_by_kind(kind: FileKind, deliveries: Iterable[Delivery]) -> list[Delivery]:
    """Return the deliveries of the given kind."""
    return [delivery for delivery in deliveries if delivery.kind == kind]


def _group_by_header(
    deliveries: Iterable[Delivery],
) -> dict[tuple[bool, tuple[str, ...]], list[str]]:
    """Group paths by layout and header so each group takes one scan. Skip empty deliveries."""
    paths = defaultdict(list)
    for delivery in deliveries:
        if header := delivery.header():
            paths[delivery.entry.is_folder, header].append(delivery.path)
    return paths


def _list_deliveries(folder: Folder) -> list[Delivery]:
    return [
        Delivery(kind, folder, entry)
        for entry in folder.entries()
        for kind in FILE_KINDS
        if entry.name.startswith(kind.prefix)
    ]
