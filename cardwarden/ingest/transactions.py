"""Validation and conversion of raw transaction lines into fact rows.

A line is rejected only if it can't be split into its fields, or if its date or amount is present
but can't be parsed. Missing values, late-arriving lines and duplicates are all accepted. Every
input line is either accepted or rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.file_names import file_day
from cardwarden.functions.parsing import (
    is_amount,
    parse_amount,
    parse_timestamp,
    trim_to_null,
)
from cardwarden.operators.frames import top_row_per_key, union_by_name
from cardwarden.schemas import (
    FACT_TRANSACTIONS,
    OPERATIONS,
    QUARANTINE,
    TRANSACTION_FILES,
    UNSPLIT_LINE_COLUMN,
)

# Quarantine reason codes.
BAD_LINE = "bad_line"
BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"
AMOUNT_OVERFLOW = "amount_overflow"
NO_ID = "no_id"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the staging columns ``typed_date``, ``typed_amt`` and ``reason`` (first failed check).

    ``reason`` is null for a valid line. Lines that are already validated are not parsed again.
    """
    if "reason" in lines.columns:
        return lines
    if UNSPLIT_LINE_COLUMN not in lines.columns:
        lines = lines.withColumn(UNSPLIT_LINE_COLUMN, F.lit(None).cast("string"))
    date_text = trim_to_null("trans_date")
    amount_text = trim_to_null("amt")
    parsed_lines = lines.withColumns(
        {
            "typed_date": parse_timestamp(date_text),
            "typed_amt": parse_amount(amount_text),
        }
    )
    amount_error = F.when(is_amount(amount_text), AMOUNT_OVERFLOW).otherwise(BAD_AMOUNT)
    reason = (
        F.when(F.isnotnull(UNSPLIT_LINE_COLUMN), BAD_LINE)
        .when(date_text.isNotNull() & F.isnull("typed_date"), BAD_DATE)
        .when(amount_text.isNotNull() & F.isnull("typed_amt"), amount_error)
    )
    return parsed_lines.withColumn("reason", reason)


def typed_fields() -> dict[str, Column]:
    """Return expressions for a validated line's trimmed fields and parsed date and amount."""
    fields = {name: trim_to_null(name) for name in TRANSACTION_FILES.fields}
    return fields | {"trans_date": F.col("typed_date"), "amt": F.col("typed_amt")}


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines as fact rows, each with its file name and line number."""
    valid_lines = validate_lines(lines).filter(F.isnull("reason"))
    return valid_lines.withColumns(typed_fields()).select(*FACT_TRANSACTIONS.columns)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines exactly as delivered, each with its rejection ``reason``."""
    return (
        validate_lines(lines).filter(F.isnotnull("reason")).select(*QUARANTINE.columns)
    )


def merge_by_id(existing_facts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge to one fact per id, deduplicating resent lines and applying corrections.

    The last delivered line for an id replaces the entire row. If there is no incoming line, the
    existing row that sorts highest is kept, so the result is deterministic. Rows without an id
    are dropped; see :func:`reject_facts_without_id`.
    """
    arrival_order = F.struct(file_day().alias("file_day"), "file_name", "line_no")
    candidates = union_by_name(
        [existing_facts, accepted.withColumn("_arrival", arrival_order)]
    )
    order_columns = ["_arrival", *OPERATIONS.columns[1:], "file_name", "line_no"]
    deduplicated = top_row_per_key(
        candidates.dropna(subset="trans_id"), ["trans_id"], order_columns
    )
    return deduplicated.select(*FACT_TRANSACTIONS.columns)


def reject_facts_without_id(facts: DataFrame) -> DataFrame:
    """Return facts with a null id as quarantine rows, since they can't be merged."""
    string_casts = {
        name: F.col(name).cast("string") for name in TRANSACTION_FILES.fields
    }
    facts_without_id = facts.filter(F.col("trans_id").isNull()).withColumns(
        string_casts
    )
    rejection_columns = {
        "reason": F.lit(NO_ID),
        UNSPLIT_LINE_COLUMN: F.lit(None).cast("string"),
    }
    return facts_without_id.withColumns(rejection_columns).select(*QUARANTINE.columns)
