"""What a delivered file's name says.

Names are met both in a column of lines and in a folder listing, so each rule is here twice.
"""

import re
from datetime import date
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day is the first eight consecutive digits, as DDMMYYYY. The calendar has no year 0.
_DATE_DIGITS_PATTERN = r"[0-9]{8}"
_DAY_MONTH_YEAR_PATTERN = r"\A(..)(..)(?!0000)(....)"

# A name that any file system takes as it is, and that isn't mistaken for a backup.
_PLAIN_NAME_PATTERN = r"[A-Za-z][A-Za-z0-9_.-]{0,150}(?<!\.backup)"
# A digest is written without digits, which could be read as a day.
_DIGITS_TO_LETTERS = ("0123456789", "ghijklmnop")


def file_day(column: str = "file_name") -> Column:
    """The day in a file name, null if there is no real date."""
    digits = F.regexp_extract(column, _DATE_DIGITS_PATTERN, 0)
    return F.regexp_replace(digits, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast(
        "date"
    )


def parse_file_day(name: str) -> date | None:
    """What :func:`file_day` gives for one name."""
    digits = _extract_date_digits(name)
    try:
        return date(int(digits[4:]), int(digits[2:4]), int(digits[:2]))
    except ValueError:
        return None


def folder_label(column: str = "file_name") -> Column:
    """A file name fit for a folder: itself if plain, else its day's digits and a digest."""
    digest = F.translate(F.sha2(column, 256), *_DIGITS_TO_LETTERS)
    stand_in = F.concat_ws(
        "_", F.lit("file"), F.regexp_extract(column, _DATE_DIGITS_PATTERN, 0), digest
    )
    return F.when(
        F.col(column).rlike(rf"\A{_PLAIN_NAME_PATTERN}\z"), F.col(column)
    ).otherwise(stand_in)


def label_of_name(name: str) -> str:
    """What :func:`folder_label` gives for one name. A label is its own label."""
    if re.fullmatch(_PLAIN_NAME_PATTERN, name):
        return name
    digest = (
        sha256(name.encode()).hexdigest().translate(str.maketrans(*_DIGITS_TO_LETTERS))
    )
    return f"file_{_extract_date_digits(name)}_{digest}"


def _extract_date_digits(name: str) -> str:
    found = re.search(_DATE_DIGITS_PATTERN, name)
    return found[0] if found else ""
