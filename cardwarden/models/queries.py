"""Entry points that fit and apply models on a folder of tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.fraud.reporting import get_all_alerts
from cardwarden.functions.times import timestamp_literal
from cardwarden.models import alert_risk, amounts, segments, volume
from cardwarden.models.refusals import RefusalModel, label_facts
from cardwarden.sources.scratch import scratch_path
from cardwarden.sources.tables import Tables
from cardwarden.sources.warehouse import open_tables


def predict_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the refusal model on earlier data, save and reload it, then score the latest week."""
    tables = open_tables(spark, folder)
    is_training = F.col("trans_date") < timestamp_literal(_latest_week_start(tables))
    model_folder = scratch_path(spark, "refusal-model")
    RefusalModel.fit(label_facts(tables.facts().filter(is_training))).save(model_folder)
    scored = RefusalModel.load(spark, model_folder).score(
        label_facts(tables.facts().filter(~is_training))
    )
    return scored.select("trans_id", "trans_date", "card_num", "label", "score")


def card_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cards by usage so that each card can be compared with its peers."""
    return segments.assign_segments(
        segments.build_usage_features(open_tables(spark, folder).facts())
    )


def unusual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the report day's transactions that are far above their card's median amount."""
    tables = open_tables(spark, folder)
    return amounts.find_amount_outliers(tables.facts(), tables.report_day)


def forecast_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return expected and actual hourly counts to help detect incomplete or duplicated loads."""
    tables = open_tables(spark, folder)
    return volume.forecast_hourly_counts(tables.facts(), _latest_week_start(tables))


def rank_alerts_by_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's alerts so that investigators see the most unusual first."""
    tables = open_tables(spark, folder)
    return alert_risk.rank_alerts(
        get_all_alerts(tables).distinct(), tables.facts(), tables.histories()
    )


def _latest_week_start(tables: Tables) -> date:
    """Return the first day of the seven-day period ending on the report day."""
    return tables.report_day - timedelta(days=volume.DAYS_PER_WEEK - 1)
