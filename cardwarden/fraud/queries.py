"""Fraud report and investigation queries, each run against a folder of tables.

Jobs that write use a sandbox warehouse, so the input folder is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.fraud import (
    card_patterns,
    casework,
    compromise,
    documents,
    reporting,
    rules,
    travel,
    verdicts,
)
from cardwarden.fraud.legacy import compare_reports
from cardwarden.fraud.reporting import get_all_alerts
from cardwarden.functions.times import day_end_exclusive, timestamp_literal, is_on_days
from cardwarden.ingest.blacklist import read_blacklist
from cardwarden.ingest.transactions import get_accepted_lines
from cardwarden.operators.linking import (
    prune_histories,
    join_owners,
    join_owners_ignoring_time,
)
from cardwarden.schemas import (
    ACCOUNTS,
    ALERT_VERDICTS,
    CARDS,
    CLIENTS,
    REP_FRAUD,
    REP_FRAUD_DETAIL,
    TRANSACTION_FILES,
)
from cardwarden.sources.tables import Tables, open_exports
from cardwarden.sources.warehouse import open_tables, create_sandbox_warehouse


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the daily report: invalid passports, expired contracts and city hops."""
    return _write_and_read_report(open_exports(spark, folder), legacy=False)


def fraud_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the daily report using the legacy rules."""
    return _write_and_read_report(open_exports(spark, folder), legacy=True)


def compare_report_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the daily report with the legacy report to support migration."""
    tables = open_tables(spark, folder)
    blacklist = read_blacklist(tables)
    corrected = reporting.build_daily_report(tables, blacklist)
    return compare_reports(
        corrected, reporting.build_daily_report(tables, blacklist, legacy=True)
    )


def fraud_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1: flag report-day transactions by clients with a blacklisted or expired passport."""
    tables = open_tables(spark, folder)
    owners = _get_report_day_owners(tables, read_blacklist(tables))
    flagged_owners = owners.filter(rules.breaks_passport_rule())
    return _get_report_day_alerts(tables, flagged_owners, rules.PASSPORT_RULE)


def fraud_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 2: flag report-day transactions on accounts with an expired contract."""
    tables = open_tables(spark, folder)
    flagged_owners = _get_report_day_owners(tables).filter(rules.breaks_contract_rule())
    return _get_report_day_alerts(
        tables, flagged_owners, rules.CONTRACT_RULE, "account_num", "valid_to"
    )


def fraud_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3: flag report-day transactions followed within an hour by one in another city."""
    tables = open_tables(spark, folder)
    days = [tables.report_day]
    person_cols = ["fio", "phone"]
    facts, histories = rules.read_rule_inputs(tables, days)
    hops = rules.city_hops(
        facts, rules.build_locator(facts, histories, *person_cols), person_cols
    )
    return hops.filter(is_on_days("event_dt", days)).select(
        "trans_id", "city", "next_city", "gap_seconds", *REP_FRAUD.columns
    )


def fraud_city_hop_successful(spark: SparkSession, folder: str) -> DataFrame:
    """Apply rule 3 using the source's current owners, reporting only successful transactions."""
    exports = open_exports(spark, folder)
    days = [exports.report_day]
    facts, histories = rules.read_rule_inputs(exports, days)
    owners = join_owners_ignoring_time(*map(exports.source, (CARDS, ACCOUNTS, CLIENTS)))
    hops = rules.find_successful_hops(facts, owners, histories.terminals)
    return hops.filter(is_on_days("event_dt", days)).select(
        "passport", "trans_id", "event_dt", "city", "next_city"
    )


def fraud_passport_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Apply rule 1 to all days, treating a passport as blacklisted only from its block time."""
    tables = open_tables(spark, folder)
    return documents.detect_passport_misuse(
        tables.facts(), tables.histories(), read_blacklist(tables)
    )


def fraud_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the transaction-level report for every loaded day."""
    exports = open_exports(spark, folder)
    draft = create_sandbox_warehouse(exports).draft()
    reporting.backfill_detail_report(draft, read_blacklist(exports))
    return draft.publish().read(REP_FRAUD_DETAIL)


def restate_fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the historical alerts added or withdrawn by loading pending late-arriving facts."""
    exports = open_exports(spark, folder)
    blacklist = read_blacklist(exports)
    draft = create_sandbox_warehouse(exports).draft()
    reporting.backfill_detail_report(draft, blacklist)

    draft = draft.publish().draft()
    accepted = get_accepted_lines(exports.read(TRANSACTION_FILES.raw))
    late_facts = accepted.filter(
        F.col("trans_date") < day_end_exclusive(draft.report_day)
    )
    changes = reporting.restate_report(draft, late_facts, blacklist)
    draft.publish()
    return changes


def fraud_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize alerts per day and rule, with people affected, first-time offenders and amounts."""
    tables = open_tables(spark, folder)
    return casework.summarize_daily_alerts(
        get_all_alerts(tables).distinct(), tables.facts()
    )


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each person's alerts into cases, using a one-day gap threshold."""
    return casework.group_alerts_into_cases(
        get_all_alerts(open_tables(spark, folder)).distinct()
    )


def top_flagged_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten terminals per rule by number of distinct people flagged."""
    tables = open_tables(spark, folder)
    return casework.rank_flagged_terminals(
        get_all_alerts(tables).distinct(), tables.facts()
    )


def alert_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of flagged people per day and rule for manual review."""
    return casework.sample_for_review(get_all_alerts(open_tables(spark, folder)))


def city_hop_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Count city changes that took under an hour, per pair of cities."""
    tables = open_tables(spark, folder)
    return travel.summarize_hop_routes(tables.facts(), tables.histories())


def city_hop_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts rule 3 would raise with alternatives to the one-hour threshold."""
    tables = open_tables(spark, folder)
    return travel.sweep_hop_limits(tables.facts(), tables.histories())


def cities_within_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Extend rule 3 from consecutive transactions to all cities in a trailing one-hour window."""
    tables = open_tables(spark, folder)
    return travel.find_multi_city_windows(tables.facts(), tables.histories())


def amount_guessing(spark: SparkSession, folder: str) -> DataFrame:
    """Flag a success that follows three declines with decreasing amounts within twenty minutes."""
    return card_patterns.detect_amount_guessing(open_tables(spark, folder).facts())


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the timestamps at which a card has made five or more transactions in ten minutes."""
    return card_patterns.detect_high_velocity(open_tables(spark, folder).facts())


def blacklist_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each blacklisted passport's transactions made after it was blocked."""
    tables = open_tables(spark, folder)
    return documents.compute_blacklist_exposure(
        tables.facts(), tables.histories(), read_blacklist(tables)
    )


def expiry_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """List passports and contracts expiring within 30 days, before their cards raise alerts."""
    tables = open_tables(spark, folder)
    return documents.find_expiring_documents(
        tables.facts(), tables.histories(), tables.report_day
    )


def cash_out_after_detail_change(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the cash withdrawn within three days after a client's phone or passport changed."""
    tables = open_tables(spark, folder)
    return compromise.detect_cash_outs(tables.facts(), tables.histories())


def deleted_key_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cards and terminals that were used after being deleted."""
    tables = open_tables(spark, folder)
    return compromise.detect_use_after_deletion(tables.facts(), tables.histories())


def common_points_of_compromise(spark: SparkSession, folder: str) -> DataFrame:
    """Score each terminal by how many of the cards used there were later misused."""
    return compromise.score_common_points_of_compromise(
        open_tables(spark, folder).facts()
    )


def fraud_rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall per day and rule from investigator verdicts."""
    exports = open_exports(spark, folder)
    return verdicts.compute_rule_quality(
        exports.facts(), get_all_alerts(exports), exports.read(ALERT_VERDICTS)
    )


def _write_and_read_report(exports: Tables, legacy: bool) -> DataFrame:
    draft = create_sandbox_warehouse(exports).draft()
    reporting.write_day_report(draft, read_blacklist(exports), legacy)
    return draft.publish().read_days(REP_FRAUD, [draft.report_day])


def _get_report_day_owners(
    tables: Tables, blacklist: DataFrame | None = None
) -> DataFrame:
    """Return the report day's owner periods, so document rules can run before facts are read."""
    day = tables.report_day
    owners = rules.build_person_periods(
        prune_histories(tables.histories(), day, day), blacklist
    )
    return owners.withColumn("report_dt", timestamp_literal(day))


def _get_report_day_alerts(
    tables: Tables, flagged_owners: DataFrame, rule: str, *detail_cols: str
) -> DataFrame:
    joined = join_owners(
        tables.facts([tables.report_day]),
        flagged_owners,
        *rules.PERSON_COLUMNS,
        *detail_cols
    )
    alerts = rules.to_events(joined).withColumn("event_type", F.lit(rule))
    return alerts.select("trans_id", *detail_cols, *REP_FRAUD.columns)
