"""Generate a small synthetic bank dataset with frequent edge cases and data quality issues.

All names, numbers and malformed strings are fictitious. Values are drawn from small pools, so
ties, duplicates, overlapping versions and boundary values are common. Only the table
constraints are enforced: source keys are unique, and a few columns are never null.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from cardwarden import schemas
from cardwarden.schemas import OPEN_END
from tests.support.tables import write_tables

REPORT_DAY = datetime(2024, 2, 26)
SECOND = timedelta(seconds=1)

CLIENT_IDS = [str(number) for number in range(1, 22)] + ["VIP-1", "007", "7 ", ""]
ACCOUNTS = [f"acc{number}" for number in range(30)] + [" acc1"]
CARDS = [f"card {number}" for number in range(40)]
TERMINALS = [f"T{number}" for number in range(24)] + ["t1", ""]
PASSPORTS = [f"{number:02d} 00" for number in range(30)] + ["", " ", " 01 00"]
PHONES = [f"+7 {number}" for number in range(90)] + ["", "  ", "01 00"]
CITIES = ["Аск", "аск", "Бург", "Ёлкино", "Z", "\U0001d400", "\uff21", ""]
ADDRESSES = ["ул. 1", 'д. "2"; кв. \\3', "a\nb", "a\r\nb", " padded ", "", "x" * 120]
LAST_NAMES = ["Иванов", "ИВАНОВ", "Иванова", "Ивнов", " Ива нов", "Петров", ""]
FIRST_NAMES = ["Ян", "Яна", "Ан"]
AMOUNTS = [
    "0",
    "-5",
    "0.01",
    "10",
    "10.01",
    "11",
    "12",
    "13.5",
    "20",
    "900",
    "999999999.99",
]

RAW_AMOUNTS = [
    *[
        "10,00",
        "10.5",
        " 7 ",
        "+3,14159",
        "-1,005",
        "0,004",
        "999999999,994",
        "0" * 50 + "1,5",
    ]
    * 4,
    *[
        "1," + "9" * 60,
        "999999999,995",
        "1000000000",
        "9" * 60,
        "",
        " ",
        "1e3",
        "1 000,5",
        ",5",
    ],
    *["5,", "NaN", "١٢", "5\n", "\t5", "5\u00a0", 'a;"b"'],
]
INVALID_TIMESTAMPS = [
    *[
        "",
        " ",
        "2024-02-30 10:00:00",
        "2024-02-27 24:00:00",
        "2024-02-27 10:00:60",
        "2024-02-27",
    ],
    *[
        "0000-00-00 00:00:00",
        "2024-2-27 10:00:00",
        "2024-02-27T10:00:00",
        "2024-02-27 10:00:00\n",
    ],
]
# Valid minimum and maximum timestamps, which some sources send when the time is unknown.
SENTINEL_TIMESTAMPS = [datetime.min, datetime.max.replace(microsecond=0)]
PENDING_DAYS = ["27022024", "28022024", "29022024", "01032024", "03032024"]


class AdversarialBankGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        tables = {
            schemas.BANK_CLIENTS: self.source(CLIENT_IDS, self.client),
            schemas.BANK_ACCOUNTS: self.source(ACCOUNTS, self.account),
            schemas.BANK_CARDS: self.source(self.padded_cards(), self.card),
            schemas.CLIENTS.history: self.history(CLIENT_IDS, self.client),
            schemas.ACCOUNTS.history: self.history(ACCOUNTS, self.account),
            schemas.CARDS.history: self.history(self.padded_cards(), self.card),
            schemas.TERMINALS.history: [
                row
                for row in self.history([*TERMINALS, None], self.terminal)
                if row[-3]
            ],
            schemas.FACT_TRANSACTIONS: self.facts(),
            schemas.TRANSACTION_FILES.raw: self.transaction_lines(),
            schemas.TERMINAL_FILES.raw: self.terminal_lines(),
            schemas.BLACKLIST_FILES.raw: self.blacklist_lines(),
            schemas.META_LOADING: self.marks(),
            schemas.ALERT_VERDICTS: self.verdicts(),
        }
        corrected_lines = (
            self.transaction_lines(),
            self.terminal_lines(),
            self.blacklist_lines(),
        )
        for file_kind, lines in zip(schemas.FILE_KINDS, corrected_lines):
            days = ("26022024", "01032024", "02032024")
            tables[file_kind.corrected] = [
                row for row in lines if any(day in row[0] for day in days)
            ]
        return write_tables(folder, tables)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values, null_rate: float = 0.06):
        return None if self.chance(null_rate) else self.random.choice(values)

    def usual(self, key: str | None, values, drift_rate: float = 0.25):
        """Return a stable value per key with occasional drift, so that versions often match."""
        stable_value = random.Random(str(key)).choice(values)
        return self.pick(values, 0.2) if self.chance(drift_rate) else stable_value

    def time(self, first_day: int = -12, last_day: int = 1) -> datetime:
        """Generate a timestamp near the report day, often exactly a threshold away from another."""
        day = self.random.choice([0, 0, -1, self.random.randint(first_day, last_day)])
        hour = self.random.choice([0, 0, 1, 5, 6, 12, 12, 23, 23])
        second = self.random.choice([0, 0, 1, 599, 600, 1200, 1201, 1800, 1801, 3599])
        day = min(max(day, first_day), last_day)
        return REPORT_DAY + timedelta(days=day, hours=hour, seconds=second)

    def expiry(self, key: str) -> datetime | None:
        day_offsets = [-400, -11, -1, 0, 1, 30, 31, 900, 900, 900]
        return self.usual(
            key, [REPORT_DAY + timedelta(days=offset) for offset in day_offsets]
        )

    def client(self, key: str) -> tuple:
        birth_dates = [datetime(1980, 1, 1), datetime(1991, 5, 5)]
        name_pools = (LAST_NAMES, FIRST_NAMES, ["Ильич", "Ильч", None])
        return (
            *(self.usual(key + pool[0], pool, 0.1) for pool in name_pools),
            self.usual(key, birth_dates, 0.1),
            self.usual(key, PASSPORTS),
            self.expiry(key),
            self.usual(key + "phone", PHONES),
        )

    def account(self, key: str) -> tuple:
        return self.expiry(key), self.usual(key, [*CLIENT_IDS, "nobody"])

    def card(self, key: str) -> tuple:
        return (self.usual(key, [*ACCOUNTS, "none"]),)

    def terminal(self, key: str | None) -> tuple:
        return tuple(
            self.usual(key, pool, 0.12) for pool in (["POS", "ATM"], CITIES, ADDRESSES)
        )

    def padded_cards(self) -> list[str]:
        return [f"{card} " for card in CARDS] + [CARDS[1], f" {CARDS[2]}  "]

    def source(self, keys, generate_values) -> list[tuple]:
        def generate_audit_time() -> datetime | None:
            return self.pick(
                [self.time(), self.time(0, 5), REPORT_DAY, schemas.INITIAL_WATERMARK],
                0.3,
            )

        return [
            (key, *generate_values(key), generate_audit_time(), generate_audit_time())
            for key in keys
            if self.chance(0.85)
        ]

    def history(self, keys, generate_values) -> list[tuple]:
        rows = []
        for key in keys:
            starts = sorted(
                self.time() for _ in range(self.random.choice([0, 0, 1, 2, 5]))
            )
            starts = [datetime(2023, self.random.randint(1, 4), 26), *starts]
            ends = [start - SECOND for start in starts[1:]] + [OPEN_END]
            for start, end in zip(starts, ends):
                if self.chance(0.08):
                    start = self.random.choice(
                        [None, OPEN_END + SECOND, OPEN_END, self.time()]
                    )
                if self.chance(0.2):
                    end = self.random.choice(
                        [OPEN_END] * 2 + [self.time(), self.time() - SECOND]
                    )
                row = (
                    key,
                    *generate_values(key),
                    start,
                    end,
                    "Y" if self.chance(0.15) else "N",
                )
                rows += [row] * self.random.choice([0, 2, *[1] * 14])
        return rows

    def operation(self, trans_id: str, timestamp, amount) -> dict:
        return {
            "trans_id": self.pick([trans_id], 0.03),
            "trans_date": timestamp,
            "card_num": (
                CARDS[0]
                if self.chance(0.33)
                else self.pick([*CARDS, "", f"{CARDS[3]} "])
            ),
            "oper_type": self.pick(
                ["PAYMENT", "PAYMENT", "WITHDRAW", "DEPOSIT", "deposit"]
            ),
            "amt": amount,
            "oper_result": self.pick(
                ["SUCCESS", "SUCCESS", "REJECT", "REJECT", "success"]
            ),
            "terminal": self.pick([*TERMINALS, "unknown"]),
        }

    def facts(self) -> list[tuple]:
        amounts = [Decimal(amount) for amount in AMOUNTS]
        ids = (f"id{self.random.randrange(900)}" for _ in range(1000))
        operations = [
            self.operation(trans_id, self.pick([self.time()]), self.pick(amounts))
            for trans_id in ids
        ]
        for _ in range(12):
            base_operation, gap_seconds = self.operation(
                "try", self.time(), None
            ), self.pick([0, 7, 400, 401], 0)
            operations += [
                base_operation
                | {
                    "trans_date": base_operation["trans_date"]
                    + (2 + attempt * gap_seconds) * SECOND,
                    "amt": Decimal(50 - attempt),
                    "oper_result": "REJECT" if attempt < 3 else "SUCCESS",
                }
                for attempt in range(4)
            ]
        duplicates = self.random.sample(operations, 60) + [operations[0]] * 150
        sentinel_operations = [
            operations[1] | {"trans_date": timestamp}
            for timestamp in SENTINEL_TIMESTAMPS
        ]
        return [
            tuple(operation.values())
            for operation in operations + duplicates + sentinel_operations
        ]

    def written_time(self, timestamp: datetime) -> str | None:
        if self.chance(0.15):
            return self.pick(INVALID_TIMESTAMPS, 0.2)
        return self.pick(["", " "], 0) + str(timestamp)

    def lines(self, file_names: list[str], generate_records) -> list[tuple]:
        """Generate each file's rows with non-consecutive line numbers, in random order."""
        rows = [
            (file_name, 2 + 3 * line_index, *fields)
            for file_index, file_name in enumerate(file_names)
            for line_index, fields in enumerate(generate_records(file_index))
        ]
        self.random.shuffle(rows)
        return rows

    def transaction_lines(self) -> list[tuple]:
        def generate_records(file_index: int):
            for _ in range(50):
                day = min(file_index + 1, 4)
                timestamp = self.time(day, day) if self.chance(0.8) else self.time()
                valid_id = f"id{self.random.randrange(800, 1100)}"
                trans_id = self.pick([valid_id] * 8 + [" id1099", ""], 0)
                record = self.operation(
                    trans_id, self.written_time(timestamp), self.pick(RAW_AMOUNTS)
                )
                yield [record[field] for field in schemas.TRANSACTION_FILES.fields]
            if sentinel := dict(zip((0, 3), SENTINEL_TIMESTAMPS)).get(file_index):
                yield [
                    "misdated",
                    str(sentinel),
                    "1",
                    CARDS[0],
                    "PAYMENT",
                    "SUCCESS",
                    "T1",
                ]

        edge_case_names = [
            "transactions_01032024_2.txt",
            "выгрузка 29022024 [a+b]/%41.csv",
            "_31022024",
        ]
        standard_names = [f"transactions_{day}.txt" for day in PENDING_DAYS[:4]]
        undated_names = ["transactions.txt.backup", "", "я" * 200]
        return self.lines(
            [*standard_names, *edge_case_names, *undated_names], generate_records
        )

    def terminal_lines(self) -> list[tuple]:
        def generate_records(_: int):
            terminal_ids = [
                key for key in [*TERMINALS, "new", None] if self.chance(0.8)
            ]
            return [
                (key, *self.terminal(key)) for key in terminal_ids + terminal_ids[:3]
            ]

        days = [*PENDING_DAYS, "26022024", "01032024_b", "undated"]
        return self.lines([f"terminals_{day}.xlsx" for day in days], generate_records)

    def blacklist_lines(self) -> list[tuple]:
        def generate_records(file_index: int):
            passports = [*PASSPORTS[: 3 + file_index], "99 99", " 02 00 ", "", " "]
            return [
                (self.written_time(self.time(-12, 3)), self.pick(passports))
                for _ in range(8)
            ]

        days = ["25022024", "26022024", *PENDING_DAYS[:2], "02032024", "99999999"]
        return self.lines(
            [f"passport_blacklist_{day}.xlsx" for day in days], generate_records
        )

    def verdicts(self) -> list[tuple]:
        ids = [f"id{number}" for number in range(0, 1000, 3)]
        outcomes = ["CONFIRMED", "DISMISSED", "DISMISSED", "PENDING", "confirmed"]
        timestamps = [REPORT_DAY, REPORT_DAY + SECOND]
        return [
            (n, self.pick(ids), self.pick(outcomes), self.pick(timestamps, 0.3))
            for n in range(600)
        ]

    def marks(self) -> list[tuple]:
        watermarks = {table.name: REPORT_DAY for table in schemas.WATERMARKED_TABLES}
        watermarks |= {
            "fact_transactions": self.time(0, 0),
            "some_other_table": self.time(),
        }
        del watermarks[
            self.random.choice(["dim_cards_hist", "fact_passport_blacklist"])
        ]
        return [
            (table_name, "dwh", watermark)
            for table_name, watermark in watermarks.items()
        ]
