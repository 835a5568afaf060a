"""Column expressions and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.schemas import REJECT, SUCCESS, TOTAL_TYPE

NIGHT_ENDS_AT_HOUR = 6


def full_name() -> Column:
    """Join last name, first name and patronymic with spaces, treating nulls as empty strings."""
    parts = ("last_name", "first_name", "patronymic")
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))


def is_successful() -> Column:
    """Check whether the transaction succeeded."""
    return F.col("oper_result") == SUCCESS


def refused() -> Column:
    """Check whether the transaction was declined."""
    return F.col("oper_result") == REJECT


def is_at_night() -> Column:
    """Check whether the transaction occurred between midnight and ``NIGHT_ENDS_AT_HOUR``."""
    return F.hour("trans_date") < NIGHT_ENDS_AT_HOUR


def log_amount() -> Column:
    """Return the natural logarithm of the amount, or null if the amount is not positive."""
    return F.log(F.col("amt").cast("double"))


def to_money_total(amount: Column) -> Column:
    """Cast a monetary sum to the reports' ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return to_money_total(F.sum(amount))


def successful_total() -> Column:
    """Sum the amounts of successful transactions."""
    return total(F.when(is_successful(), F.col("amt")))


def operation_totals() -> list[Column]:
    """Return the ``operations``, ``rejects`` and ``amount`` aggregates over facts."""
    return [
        F.count("*").alias("operations"),
        F.count_if(refused()).alias("rejects"),
        total("amt").alias("amount"),
    ]


def combined_totals() -> list[Column]:
    """Return aggregates that roll up rows produced by :func:`operation_totals`."""
    return [
        F.sum("operations").alias("operations"),
        F.sum("rejects").alias("rejects"),
        total("amount").alias("amount"),
    ]
