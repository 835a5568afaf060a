"""Predict the probability that a transaction is refused."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.measures import (
    is_at_night,
    log_amount,
    refused,
    is_successful,
)
from cardwarden.operators.frames import create_literal_df, union_by_name
from cardwarden.operators.skew import salted_join
from cardwarden.schemas import DEPOSIT, WITHDRAW
from cardwarden.sources.scratch import materialize

# Pseudo-counts that smooth each card's refusal odds, so that cards with little or no history stay
# close to the prior. The regression corrects for the bank's actual base rate.
_PRIOR_REFUSALS = 2
_PRIOR_SUCCESSES = 23

# Features are logarithms or flags; differences below this don't matter for the fit.
_FEATURE_BIN_WIDTH = 0.25


def label_facts(facts: DataFrame) -> DataFrame:
    """Return deduplicated facts with a date and a known outcome; ``label`` is 1 for a refusal."""
    valid_facts = facts.filter(
        F.col("trans_date").isNotNull() & (refused() | is_successful())
    )
    return valid_facts.distinct().withColumn("label", refused().cast("int"))


@dataclass(frozen=True)
class RefusalModel:
    """A logistic regression on transaction features and per-card historical statistics."""

    regression: LogisticRegressionModel
    card_records: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "RefusalModel":
        """Fit the model on transactions labelled by :func:`label_facts`."""
        train_df = materialize(
            train_df.select("card_num", "trans_date", "oper_type", "amt", "label")
        )
        card_stats = train_df.groupBy("card_num").agg(
            F.sum("label").alias("refusals"),
            F.sum(1 - F.col("label")).alias("successes"),
            F.avg(log_amount()).alias("usual_amount"),
        )
        card_stats = materialize(card_stats)
        # Exclude each transaction's own label from its card's counts to avoid target leakage.
        leave_one_out_df = salted_join(
            train_df, card_stats, ["card_num"], "left"
        ).withColumns(
            {
                "refusals": F.col("refusals") - F.col("label"),
                "successes": F.col("successes") - 1 + F.col("label"),
            }
        )
        return cls(_fit_logistic_regression(leave_one_out_df), card_stats)

    def save(self, folder: str) -> None:
        self.regression.save(f"{folder}/regression")
        self.card_records.write.parquet(f"{folder}/card_records")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RefusalModel":
        regression = LogisticRegressionModel.load(f"{folder}/regression")
        return cls(regression, spark.read.parquet(f"{folder}/card_records"))

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``score``, the refusal probability, without using the transactions' own outcomes."""
        with_card_stats = salted_join(
            transactions, self.card_records, ["card_num"], "left"
        )
        examples = with_card_stats.withColumn(
            "features", array_to_vector(F.array(*_feature_columns()))
        )
        probability = vector_to_array(F.col("probability"))[1].alias("score")
        return self.regression.transform(examples).select(
            *transactions.columns, probability
        )


def _fit_logistic_regression(examples: DataFrame) -> LogisticRegressionModel:
    """Fit on all examples, aggregated into feature bins weighted by row count.

    The solver scans its input many times, and the number of bins barely grows with the data.
    """
    binned_features = {
        f"feature_{index}": F.rint(feature / _FEATURE_BIN_WIDTH) * _FEATURE_BIN_WIDTH
        for index, feature in enumerate(_feature_columns())
    }
    # One placeholder row per label keeps the fit defined on empty or single-class training data.
    placeholders = create_literal_df(examples.sparkSession, [(0,), (1,)], "label int")
    bin_counts = (
        union_by_name([examples.withColumns(binned_features), placeholders])
        .groupBy("label", *binned_features)
        .count()
    )
    vector = array_to_vector(F.array(*binned_features))
    weighted = materialize(bin_counts.fillna(0.0)).withColumn("features", vector)
    return LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(weighted)


def _feature_columns() -> list[Column]:
    """Return the regression's feature expressions, with nulls imputed as 0."""
    odds = (F.col("refusals") + _PRIOR_REFUSALS) / (
        F.col("successes") + _PRIOR_SUCCESSES
    )
    amount_deviation = log_amount() - F.col("usual_amount")
    features = [
        F.log(odds * _PRIOR_SUCCESSES / _PRIOR_REFUSALS),
        log_amount(),
        log_amount().isNull(),
        amount_deviation,
        F.greatest(amount_deviation, F.lit(0.0)),
        F.col("oper_type") == WITHDRAW,
        F.col("oper_type") == DEPOSIT,
        is_at_night(),
    ]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
