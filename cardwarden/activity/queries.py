"""Activity extracts, summaries and estimates, each run on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.activity import estimates, summaries
from cardwarden.schemas import SOURCE_DIMENSIONS, TERMINALS
from cardwarden.sources.tables import open_exports
from cardwarden.sources.warehouse import open_tables


def client_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily client activity with trailing seven-day totals, for tuning fraud rules."""
    tables = open_tables(spark, folder)
    return summaries.aggregate_client_daily_activity(tables.facts(), tables.histories())


def city_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate operations and turnover by day, city and operation type, with subtotals."""
    tables = open_tables(spark, folder)
    return summaries.build_turnover_rollup(
        tables.facts(), tables.read(TERMINALS.history)
    )


def approx_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active cards per city, by day and over the trailing seven days."""
    tables = open_tables(spark, folder)
    return estimates.estimate_active_cards(
        tables.facts(), tables.read(TERMINALS.history)
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily amount quantiles per operation type, as a basis for alert thresholds."""
    return estimates.compute_amount_quantiles(open_tables(spark, folder).facts())


def approx_busiest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: cards and terminals with a large share of each day's operations."""
    return estimates.find_heavy_hitters(open_tables(spark, folder).facts())
