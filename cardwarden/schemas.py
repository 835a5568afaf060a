"""Schema definitions for source, raw, staging, warehouse and report tables.

All timestamps are ``timestamp_ntz`` with second precision. They represent the bank's local time
and must not be affected by the session time zone. All keys are strings.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.functions.file_names import folder_label

# Sentinels for the end time of an open version and the watermark of a table not yet loaded.
OPEN_END = datetime(2999, 12, 31)
INITIAL_WATERMARK = datetime(1900, 1, 1)

# Values of deleted_flg.
LIVE = "N"
DELETED = "Y"

# Values of oper_result.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Values of oper_type for cash transactions.
WITHDRAW = "WITHDRAW"
DEPOSIT = "DEPOSIT"

# Corrupt record column: holds the raw text of a line that cannot be parsed into fields.
UNSPLIT_LINE_COLUMN = "unsplit_line"

AMOUNT_TYPE = "decimal(11,2)"
TOTAL_TYPE = "decimal(21,2)"


@dataclass(frozen=True)
class Partition:
    """A partition column, computed by applying ``derive`` to the ``source`` column."""

    name: str
    type: str
    source: str
    derive: Callable[[str], Column]


@dataclass(frozen=True)
class Table:
    """A named table with a fixed schema, written as Spark DDL."""

    name: str
    schema: str
    partitions: tuple[Partition, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def partition_values(self) -> dict[str, Column]:
        """Return the expression for each partition column, outermost first."""
        return {
            partition.name: partition.derive(partition.source)
            for partition in self.partitions
        }


def partition_by_day(column: str) -> Partition:
    """Define a daily partition on a timestamp column."""
    return Partition("day", "date", column, F.to_date)


def _version_state(end: str) -> Column:
    return F.expr(f"if({end} = TIMESTAMP_NTZ '{OPEN_END}', '{OPEN_STATE}', 'closed')")


# Partitions by delivered file and, for history tables, by version state (open or closed).
DELIVERY_PARTITION = Partition("delivery", "string", "file_name", folder_label)
STATE_PARTITION = Partition("state", "string", "effective_to", _version_state)
OPEN_STATE = "open"

_CHANGE_TIMES_DDL = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_PERIOD_DDL = (
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
)
_LINEAGE_DDL = "file_name string, line_no bigint"
_CLIENT_DDL = (
    "client_id string, last_name string, first_name string, patronymic string, "
    "date_of_birth timestamp_ntz, passport_num string, passport_valid_to timestamp_ntz, "
    "phone string"
)
_ACCOUNT_DDL = "account_num string, valid_to timestamp_ntz, client string"
_CARD_DDL = "card_num string, account_num string"
_TERMINAL_DDL = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
_RAW_TRANSACTION_DDL = (
    "trans_id string, trans_date string, amt string, card_num string, oper_type string, "
    "oper_result string, terminal string"
)
_RAW_BLACKLIST_DDL = "entry_dt string, passport_num string"

# Current state of the source system, one row per key. Its `account` column maps to account_num.
BANK_CLIENTS = Table("bank_clients", f"{_CLIENT_DDL}, {_CHANGE_TIMES_DDL}")
BANK_ACCOUNTS = Table(
    "bank_accounts",
    f"account string, valid_to timestamp_ntz, client string, {_CHANGE_TIMES_DDL}",
)
BANK_CARDS = Table(
    "bank_cards", f"card_num string, account string, {_CHANGE_TIMES_DDL}"
)

# Card transactions. The fact table adds the source file and line number, where known.
OPERATIONS = Table(
    "operations",
    "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
    f"amt {AMOUNT_TYPE}, oper_result string, terminal string",
)
FACT_TRANSACTIONS = Table(
    "fact_transactions",
    f"{_LINEAGE_DDL}, {OPERATIONS.schema}",
    (DELIVERY_PARTITION, partition_by_day("trans_date")),
)
FACT_BLACKLIST = Table(
    "fact_passport_blacklist",
    "passport_num string, entry_dt timestamp_ntz, file_day date",
)
QUARANTINE = Table(
    "quarantine_transactions",
    f"{_LINEAGE_DDL}, {_RAW_TRANSACTION_DDL}, reason string, {UNSPLIT_LINE_COLUMN} string",
    (DELIVERY_PARTITION,),
)
META_LOADING = Table(
    "meta_loading", "tablename string, dbname string, last_update timestamp_ntz"
)

REP_FRAUD = Table(
    "rep_fraud",
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, "
    "report_dt timestamp_ntz",
    (partition_by_day("report_dt"),),
)
REP_FRAUD_DETAIL = Table(
    "rep_fraud_detail",
    f"trans_id string, terminal string, amt {AMOUNT_TYPE}, {REP_FRAUD.schema}",
    REP_FRAUD.partitions,
)
ALERT_VERDICTS = Table(
    "alert_verdicts",
    "verdict_id bigint, trans_id string, verdict string, decided_at timestamp_ntz",
)


@dataclass(frozen=True)
class FileKind:
    """A type of daily input file, with its file name prefix, fields and declared field widths.

    ``is_sheet`` is true for spreadsheet exports.
    """

    name: str
    prefix: str
    raw: Table
    staging: Table
    widths: tuple[int, ...]
    is_sheet: bool

    @property
    def corrected(self) -> Table:
        """The raw table for corrected files that were redelivered after the original load."""
        return Table(self.raw.name.replace("raw_", "corrected_"), self.raw.schema)

    @property
    def fields(self) -> list[str]:
        """The data field names in file order, excluding lineage columns."""
        return self.raw.columns[2:]


TRANSACTION_FILES = FileKind(
    name="transactions",
    prefix="transaction",
    raw=Table("raw_transactions", f"{_LINEAGE_DDL}, {_RAW_TRANSACTION_DDL}"),
    staging=Table(
        "stg_transactions",
        f"{QUARANTINE.schema}, typed_date timestamp_ntz, typed_amt {AMOUNT_TYPE}",
    ),
    widths=(15, 20, 20, 20, 10, 10, 10),
    is_sheet=False,
)
TERMINAL_FILES = FileKind(
    name="terminals",
    prefix="terminals",
    raw=Table("raw_terminals", f"{_LINEAGE_DDL}, {_TERMINAL_DDL}"),
    staging=Table("stg_terminals", f"{_LINEAGE_DDL}, {_TERMINAL_DDL}"),
    widths=(10, 5, 50, 100),
    is_sheet=True,
)
BLACKLIST_FILES = FileKind(
    name="passport_blacklist",
    prefix="passport_blacklist",
    raw=Table("raw_blacklist", f"{_LINEAGE_DDL}, {_RAW_BLACKLIST_DDL}"),
    staging=Table("stg_passport_blacklist", f"{_LINEAGE_DDL}, {_RAW_BLACKLIST_DDL}"),
    widths=(20, 15),
    is_sheet=True,
)
FILE_KINDS = (TRANSACTION_FILES, TERMINAL_FILES, BLACKLIST_FILES)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension: its history table and the tables used to load it."""

    history: Table
    source: Table
    staging: Table
    key_snapshot: Table

    @property
    def key(self) -> str:
        return self.history.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The tracked columns, excluding the key, validity period and deletion flag."""
        return self.history.columns[1:-3]


CLIENTS = Dimension(
    history=Table(
        "dim_clients_hist", f"{_CLIENT_DDL}, {_PERIOD_DDL}", (STATE_PARTITION,)
    ),
    source=BANK_CLIENTS,
    staging=Table("stg_clients", f"{_CLIENT_DDL}, {_CHANGE_TIMES_DDL}"),
    key_snapshot=Table("stg_keys_clients", "client_id string"),
)
ACCOUNTS = Dimension(
    history=Table(
        "dim_accounts_hist", f"{_ACCOUNT_DDL}, {_PERIOD_DDL}", (STATE_PARTITION,)
    ),
    source=BANK_ACCOUNTS,
    staging=Table("stg_accounts", f"{_ACCOUNT_DDL}, {_CHANGE_TIMES_DDL}"),
    key_snapshot=Table("stg_keys_accounts", "account_num string"),
)
CARDS = Dimension(
    history=Table("dim_cards_hist", f"{_CARD_DDL}, {_PERIOD_DDL}", (STATE_PARTITION,)),
    source=BANK_CARDS,
    staging=Table("stg_cards", f"{_CARD_DDL}, {_CHANGE_TIMES_DDL}"),
    key_snapshot=Table("stg_keys_cards", "card_num string"),
)
TERMINALS = Dimension(
    history=Table(
        "dim_terminals_hist", f"{_TERMINAL_DDL}, {_PERIOD_DDL}", (STATE_PARTITION,)
    ),
    source=TERMINAL_FILES.raw,
    staging=TERMINAL_FILES.staging,
    key_snapshot=Table("stg_keys_terminals", "terminal_id string"),
)

# Clients, accounts and cards come from the source system; terminals come from daily files.
SOURCE_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*SOURCE_DIMENSIONS, TERMINALS)

HISTORY_TABLES = tuple(dimension.history for dimension in DIMENSIONS)
WATERMARKED_TABLES = (*HISTORY_TABLES, FACT_TRANSACTIONS, FACT_BLACKLIST)
STAGING_TABLES = (
    *(dimension.staging for dimension in SOURCE_DIMENSIONS),
    *(kind.staging for kind in FILE_KINDS),
    *(dimension.key_snapshot for dimension in DIMENSIONS),
)
# Tables exposed to analysts, and the full set of tables in a new warehouse.
PUBLISHED_TABLES = (*WATERMARKED_TABLES, META_LOADING, REP_FRAUD)
WAREHOUSE_TABLES = (*STAGING_TABLES, *PUBLISHED_TABLES, QUARANTINE)
