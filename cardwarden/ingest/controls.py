"""Data quality checks on delivered files and on data from append-only loads."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.file_names import file_day
from cardwarden.functions.measures import total
from cardwarden.functions.times import calendar_day
from cardwarden.functions.versions import is_current
from cardwarden.ingest.blacklist import get_listing_periods
from cardwarden.ingest.terminals import list_file_days
from cardwarden.ingest.transactions import (
    get_accepted_lines,
    validate_lines,
    typed_fields,
)
from cardwarden.operators.frames import union_by_name
from cardwarden.operators.sizing import materialize_if_large
from cardwarden.operators.skew import salted_join
from cardwarden.schemas import OPERATIONS, TOTAL_TYPE, FileKind


def check_delivery_statuses(
    lines_by_kind: Mapping[FileKind, DataFrame], watermark: datetime
) -> DataFrame:
    """Report whether exactly one file arrived for each pending day and file kind."""
    files = union_by_name(
        lines.groupBy("file_name").count().withColumn("kind", F.lit(kind.name))
        for kind, lines in lines_by_kind.items()
    )
    pending_files = files.withColumn("file_day", file_day()).filter(
        F.col("file_day") > calendar_day(watermark)
    )

    def count_deliveries(kind: FileKind) -> Column:
        kind_line_count = F.when(F.col("kind") == kind.name, F.col("count"))
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.count(kind_line_count).alias("files"),
            F.coalesce(F.sum(kind_line_count), F.lit(0)).alias("line_count"),
        )

    daily_counts = pending_files.groupBy("file_day").agg(
        F.array(*map(count_deliveries, lines_by_kind)).alias("kinds")
    )
    file_count = F.col("files")
    status = (
        F.when(file_count == 0, "missing")
        .when(file_count == 1, "ok")
        .otherwise("several")
    )
    return daily_counts.select("file_day", F.inline("kinds")).withColumn(
        "status", status
    )


def find_overlong_values(kind: FileKind, lines: DataFrame) -> DataFrame:
    """Return one row per line and field whose raw value exceeds the declared width."""
    widths = dict(zip(kind.fields, kind.widths, strict=True))
    length_structs = (
        F.struct(
            F.lit(field).alias("column_name"),
            F.length(field).alias("value_length"),
            F.lit(width).alias("max_length"),
        )
        for field, width in widths.items()
    )
    max_excess = F.greatest(
        *(F.length(field) - width for field, width in widths.items())
    )
    overlong_lines = lines.filter(max_excess > 0).withColumn(
        "tablename", F.lit(kind.raw.name)
    )
    field_lengths = overlong_lines.select(
        "tablename", "file_name", "line_no", F.inline(F.array(*length_structs))
    )
    return field_lengths.filter(F.col("value_length") > F.col("max_length"))


def compute_control_totals(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Count accepted, rejected, late and already loaded lines, and sum the amount, per file."""
    is_valid = F.isnull("reason")
    fields = typed_fields()
    control_fields = F.struct(
        *(fields[name].alias(name) for name in ("trans_id", "trans_date", "amt"))
    )
    parsed_lines = validate_lines(lines).select(
        "file_name", F.when(is_valid, control_fields).alias("line")
    )
    parsed_lines = materialize_if_large(
        parsed_lines.select("file_name", F.isnotnull("line").alias("good"), "line.*")
    )

    delivered_ids = parsed_lines.select("trans_id").distinct()
    loaded_ids = (
        facts.select("trans_id").distinct().join(delivered_ids, "trans_id", "left_semi")
    )
    flagged_lines = salted_join(
        parsed_lines,
        materialize_if_large(loaded_ids).withColumn("loaded", F.lit(True)),
        ["trans_id"],
        "left",
    )
    return flagged_lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if("good").alias("accepted"),
        F.count_if(~F.col("good")).alias("rejected"),
        total("amt").alias("amount"),
        F.count_if(F.to_date("trans_date") < file_day()).alias("late"),
        F.count("loaded").alias("already_loaded"),
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
    )


def summarize_delivery_delays(lines: DataFrame) -> DataFrame:
    """Aggregate accepted lines by file day and number of days late.

    ``share_so_far`` is the cumulative share of the day's lines with at most that delay. It
    indicates how long a daily report must be treated as provisional.
    """
    dated_lines = get_accepted_lines(lines).withColumn("file_day", file_day())
    delay_totals = (
        dated_lines.groupBy(
            "file_day", F.datediff("file_day", "trans_date").alias("days_late")
        )
        .agg(F.count("*").alias("line_count"), total("amt").alias("amount"))
        .dropna(subset="days_late")
    )
    day_window = Window.partitionBy("file_day")
    line_count = F.sum("line_count")
    cumulative_share = line_count.over(
        day_window.orderBy("days_late")
    ) / line_count.over(day_window)
    return delay_totals.withColumn("share_so_far", cumulative_share)


def find_withdrawn_passports(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Find passports no longer in the latest blacklist, with their count of current ``holders``.

    The loaded blacklist is append-only, so rule 1 continues to flag these clients.
    """
    latest_day = max(list_file_days(lines), default=None)
    withdrawn = get_listing_periods(lines).filter(
        F.col("last_day") < calendar_day(latest_day)
    )
    by_passport = clients.filter(is_current()).groupBy("passport_num")
    holder_counts = by_passport.agg(F.countDistinct("client_id").alias("holders"))
    return withdrawn.join(holder_counts, "passport_num", "left").fillna(0, "holders")


def find_duplicate_ids(facts: DataFrame) -> DataFrame:
    """Find duplicate transaction ids, with their row count, variant count and excess amount."""
    variants = facts.dropna(subset="trans_id").groupBy(*OPERATIONS.columns).count()
    excess_amount = F.sum(F.col("amt") * F.col("count")) - F.max("amt")
    id_stats = variants.groupBy("trans_id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt"),
        excess_amount.cast(TOTAL_TYPE).alias("excess_amount"),
    )
    return id_stats.filter(F.col("copies") > 1)
