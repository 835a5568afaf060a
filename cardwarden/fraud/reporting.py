"""Build the stored fraud reports. Daily partitions are always overwritten, never appended to."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.fraud import rules
from cardwarden.fraud.legacy import legacy_report
from cardwarden.fraud.owners import read_stored_owners
from cardwarden.functions.times import is_on_days, interval_seconds
from cardwarden.ingest.blacklist import read_blacklist
from cardwarden.ingest.transactions import get_accepted_lines
from cardwarden.operators.frames import (
    collect_distinct_days,
    create_literal_df,
    union_by_name,
)
from cardwarden.schemas import (
    FACT_TRANSACTIONS,
    WATERMARKED_TABLES,
    REP_FRAUD,
    REP_FRAUD_DETAIL,
    TRANSACTION_FILES,
    Table,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.scratch import materialize
from cardwarden.sources.tables import Tables
from cardwarden.sources.warehouse import Draft, Release

# Metadata key recording the table versions the detail report was built from.
_DETAIL_LINEAGE_KEY = "rep_fraud_detail made from"


def build_alerts_for_days(
    tables: Tables,
    blacklist: DataFrame,
    days: Sequence[date],
    report: Table = REP_FRAUD,
) -> DataFrame:
    """Build the alerts for the given days, reading only the facts they depend on."""
    facts, histories = rules.read_rule_inputs(tables, days)
    if owners := read_stored_owners(tables, blacklist, days):
        alerts = rules.build_alerts_from_owners(
            facts, owners, histories.terminals, report
        )
    else:
        alerts = rules.alerts(facts, histories, blacklist, report)
    return alerts.filter(is_on_days("event_dt", days))


def build_daily_report(
    tables: Tables,
    blacklist: DataFrame,
    legacy: bool = False,
    successful_only: bool = False,
) -> DataFrame:
    """Build the report for the day of the latest loaded transaction.

    ``successful_only`` is only supported with the ``legacy`` rules.
    """
    day = tables.report_day
    if legacy:
        return legacy_report(
            tables.facts(), tables.histories(), blacklist, day, successful_only
        )
    if successful_only:
        raise ValueError(
            "only the legacy report can be limited to successful operations"
        )
    return build_alerts_for_days(tables, blacklist, [day])


def write_day_report(
    draft: Draft,
    blacklist: DataFrame,
    legacy: bool = False,
    successful_only: bool = False,
) -> None:
    """Overwrite the report day's partition of ``rep_fraud``, so reruns are idempotent."""
    report = build_daily_report(draft, blacklist, legacy, successful_only)
    draft.replace_partitions(REP_FRAUD, report, [draft.report_day])


def write_touched_days(draft: Draft, blacklist: DataFrame) -> None:
    """Overwrite every ``rep_fraud`` partition that the staged transactions can affect.

    Reporting only the latest day would miss late-arriving transactions and hops across midnight.
    """
    staged_facts = get_accepted_lines(draft.read(TRANSACTION_FILES.staging))
    days = sorted({draft.report_day, *get_affected_days(staged_facts)})
    draft.replace_partitions(
        REP_FRAUD, build_alerts_for_days(draft, blacklist, days), days
    )


def backfill_detail_report(draft: Draft, blacklist: DataFrame | None = None) -> None:
    """Rebuild the transaction-level ``rep_fraud_detail`` for every day that has facts.

    With the default (warehouse) blacklist, :func:`get_all_alerts` can reuse the result.
    """
    draft.create(REP_FRAUD_DETAIL)
    stored_days = draft.stored_days(REP_FRAUD_DETAIL)
    covered_days = stored_days and collect_distinct_days(
        draft.facts(stored_days), F.to_date("trans_date")
    )
    effective_blacklist = read_blacklist(draft) if blacklist is None else blacklist
    alerts = rules.alerts(draft.facts(), draft.histories(), effective_blacklist)
    draft.replace_partitions(REP_FRAUD_DETAIL, alerts, covered_days)
    is_reusable = blacklist is None and covered_days == stored_days
    draft.notes[_DETAIL_LINEAGE_KEY] = (
        draft.version_of(*WATERMARKED_TABLES) if is_reusable else None
    )


def get_all_alerts(tables: Tables) -> DataFrame:
    """Return the detail report for all days, recomputing it unless the stored one is up to date."""
    if isinstance(tables, Release):
        if tables.notes.get(_DETAIL_LINEAGE_KEY) == tables.version_of(
            *WATERMARKED_TABLES
        ):
            return tables.read(REP_FRAUD_DETAIL)
    return rules.alerts(tables.facts(), tables.histories(), read_blacklist(tables))


def get_affected_days(facts: DataFrame) -> list[date]:
    """Return affected report days: each fact's day, plus the previous day if it is before 01:00."""
    event_time = F.col("trans_date")
    affected_days = F.array(
        F.to_date(event_time),
        F.to_date(event_time - interval_seconds(rules.HOP_LIMIT_SECONDS)),
    )
    return collect_distinct_days(facts, F.explode(affected_days))


def restate_report(
    draft: Draft, late_facts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Load late-arriving facts and overwrite the ``rep_fraud_detail`` partitions they change.

    Returns the alerts that were ``added`` or ``withdrawn``. Unaffected partitions are not read.
    """
    report = REP_FRAUD_DETAIL
    _, affected_days = run_concurrently(
        draft.spark,
        lambda: draft.append(FACT_TRANSACTIONS, late_facts),
        lambda: get_affected_days(late_facts),
    )
    if not affected_days:
        return create_literal_df(
            draft.spark, [], f"change_type string, {report.schema}"
        )

    new_alerts = materialize(
        build_alerts_for_days(draft, blacklist, affected_days, report)
    )
    combined = union_by_name(
        [
            new_alerts.withColumn("is_new", F.lit(True)),
            draft.read_days(report, affected_days),
        ]
    )
    row_counts = combined.groupBy(*report.columns).agg(
        F.count("is_new").alias("new_rows"),
        F.count_if(F.isnull("is_new")).alias("old_rows"),
    )
    differences = materialize(row_counts.filter(F.col("new_rows") != F.col("old_rows")))
    changed_days = collect_distinct_days(differences, F.to_date("report_dt"))
    draft.replace_partitions(
        report, new_alerts.filter(is_on_days("report_dt", changed_days)), changed_days
    )

    change_type = F.when(F.col("old_rows") == 0, "added").when(
        F.col("new_rows") == 0, "withdrawn"
    )
    changes = differences.select(change_type.alias("change_type"), *report.columns)
    return changes.dropna(subset="change_type")
