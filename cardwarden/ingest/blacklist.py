"""Passport blacklist ingestion. Each delivered file is a full, cumulative snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.file_names import file_day
from cardwarden.functions.parsing import parse_timestamp, trim_to_null
from cardwarden.schemas import BLACKLIST_FILES, FACT_BLACKLIST
from cardwarden.sources.tables import Tables


def parse_blacklist_entries(lines: DataFrame) -> DataFrame:
    """Parse lines that have a passport. An unparseable ``entry_dt`` or ``file_day`` is null."""
    entries = lines.select(
        trim_to_null("passport_num").alias("passport_num"),
        parse_timestamp(trim_to_null("entry_dt")).alias("entry_dt"),
        file_day().alias("file_day"),
    )
    return entries.filter(F.col("passport_num").isNotNull())


def get_listing_periods(lines: DataFrame) -> DataFrame:
    """Return each passport's first and last file day, and its entry time on the first.

    Undated files are ignored. The result doesn't depend on the order of the lines, so ``lines``
    may be a streaming DataFrame.
    """
    first_listing = F.min(
        F.struct("file_day", F.isnull("entry_dt").alias("undated"), "entry_dt")
    )
    dated_entries = parse_blacklist_entries(lines).filter(F.col("file_day").isNotNull())
    return dated_entries.groupBy("passport_num").agg(
        first_listing["entry_dt"].alias("entry_dt"),
        first_listing["file_day"].alias("first_day"),
        F.max("file_day").alias("last_day"),
    )


def get_first_listings(lines: DataFrame) -> DataFrame:
    """Return the first delivered entry for each passport."""
    periods = get_listing_periods(lines).withColumnRenamed("first_day", "file_day")
    return periods.select(*FACT_BLACKLIST.columns)


def read_blacklist(tables: Tables) -> DataFrame:
    """Return one row per blacklisted ``passport``, with its earliest entry time as ``blocked_at``.

    Reads the raw lines from exports, or the loaded fact table from a warehouse.
    """
    if tables.has(BLACKLIST_FILES.raw):
        entries = parse_blacklist_entries(tables.read(BLACKLIST_FILES.raw))
    else:
        entries = tables.read(FACT_BLACKLIST)
    by_passport = entries.groupBy(F.col("passport_num").alias("passport"))
    return by_passport.agg(F.min("entry_dt").alias("blocked_at"))
