"""Read semicolon-delimited files with a header as strings, tracking file name and line number.

A *single file* is delivered by an upstream sender. Spark splits it across tasks, and this module
numbers and parses its lines. Malformed lines are never dropped: a line that does not match the
header is either preserved in ``unsplit_line`` or causes the file to be rejected.

*Part files* are written by Spark when existing table rows are landed as a delivery. They include
the original file name and line number, and preserve every value exactly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cardwarden.operators.running import order_groups
from cardwarden.operators.skew import salted_join
from cardwarden.schemas import UNSPLIT_LINE_COLUMN, FileKind
from cardwarden.sources.scratch import materialize

SEPARATOR = ";"
# Columns in part files that identify each row's source file and line.
LINEAGE_COLUMNS = ("file_name", "line_no")
# A spreadsheet row spanning more lines than this is assumed to contain an unclosed quote.
MAX_LINES_PER_ROW = 1000

# Alternative header names used by senders, mapped to canonical field names.
HEADER_ALIASES = {"date": "entry_dt", "passport": "passport_num"}

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A field is either quoted, with embedded quotes doubled, or has no separators or line breaks.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^;\n]*+)'
# A line whose first field has only a closing quote is a continuation of an earlier row.
_LINE_START_PATTERN = r'\A(?![^";]++"(?:;|\z))'
# Part files encode null as the noncharacter U+FFFF to distinguish it from an empty string. Values
# starting with that character are escaped by prepending another. Values may contain line breaks,
# so part files are not splittable and their size is capped instead.
_NULL_SENTINEL = "\uffff"
_PART_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "header": True,
    "nullValue": _NULL_SENTINEL,
    "lineSep": "\n",
    "escape": "\\",
}
_LINES_PER_PART = 250_000

# Magic bytes of a zip archive, used to detect .xlsx workbooks.
_ZIP_SIGNATURE = "PK\x03\x04"


class UnreadableFileError(ValueError):
    """Raised when a file cannot be parsed without data loss or corruption."""


class InvalidHeaderError(UnreadableFileError):
    """Raised when a header does not match the expected fields by name or by position."""


def parse_header(line: str) -> tuple[str, ...]:
    """Parse the column names from a header line."""
    return tuple(name.strip('\ufeff"') for name in line.split(SEPARATOR))


def map_header_to_fields(
    kind: FileKind, header: Sequence[str], extra_fields: Sequence[str] = ()
) -> tuple[str, ...]:
    """Map each header column to a field in ``kind.fields`` or ``extra_fields``.

    Columns are matched by name in any order, and unused columns are ignored. A header with
    unrecognized names is matched by position, provided no recognized name is out of place.
    """
    if header[0].startswith(_ZIP_SIGNATURE):
        raise InvalidHeaderError(
            f"a {kind.name} file is a workbook; deliver its sheet as text"
        )
    normalized_names = (name.strip('" ').lower() for name in header)
    names = [HEADER_ALIASES.get(name, name) for name in normalized_names]
    fields = [*extra_fields, *kind.fields]
    if all(names.count(field) == 1 for field in fields):
        return tuple(
            name if name in fields else f"_unused_{index}"
            for index, name in enumerate(names)
        )
    if len(names) == len(fields) and all(
        name == field or name not in fields for name, field in zip(names, fields)
    ):
        return tuple(fields)
    raise InvalidHeaderError(
        f"{kind.name} files need the columns {fields}, not {names}"
    )


def scan_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read the raw lines of single files as input for :func:`split_lines`."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    block_start = F.col("_metadata.file_block_start")
    lines_df = reader.format("text").load(paths)
    return lines_df.select(file_name, block_start, "value").toDF(
        "file_name", "_block", "_text"
    )


def split_lines(raw_df: DataFrame, kind: FileKind, header: Sequence[str]) -> DataFrame:
    """Number the lines and parse them using ``header``, skipping header and blank lines.

    Text file lines must match the header's field count; otherwise their fields are null and the
    raw text is kept in ``unsplit_line``. Spreadsheet rows may omit trailing fields or contain
    quoted line breaks. Any other malformed row rejects the whole spreadsheet, because a skipped
    row would be treated as a deletion.
    """
    columns = map_header_to_fields(kind, header)
    lines_df = _with_line_numbers(raw_df)
    rows_df = _merge_multiline_rows(lines_df) if kind.is_sheet else lines_df
    text = F.col("_text")
    max_separators = len(columns) - 1
    separator_range = f"{0 if kind.is_sheet else max_separators},{max_separators}"
    is_valid = text.rlike(
        rf"{_LINE_START_PATTERN}{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{separator_range}}}\z"
    )
    fields = F.from_csv(
        F.when(is_valid, text), _string_schema(columns), _CSV_OPTIONS
    ).alias("_fields")
    data_df = rows_df.filter((F.col("line_no") > 1) & (F.trim(text) != ""))
    parsed_df = data_df.select(
        *LINEAGE_COLUMNS, fields, F.when(~is_valid, text).alias(UNSPLIT_LINE_COLUMN)
    )
    parsed_df = parsed_df.select(
        *LINEAGE_COLUMNS,
        *(f"_fields.{name}" for name in kind.fields),
        UNSPLIT_LINE_COLUMN,
    )
    if not kind.is_sheet:
        return parsed_df
    _raise_on_malformed_lines(
        data_df.filter(~is_valid), f"doesn't split into {len(columns)} fields"
    )
    return parsed_df.drop(UNSPLIT_LINE_COLUMN)


def scan_parts(
    reader: DataFrameReader | DataStreamReader,
    kind: FileKind,
    paths: str | list[str],
    header: Sequence[str],
) -> DataFrame:
    """Read part files with the given header. A header mismatch or malformed row fails the job."""
    columns = map_header_to_fields(kind, header, LINEAGE_COLUMNS)
    options = {
        **_PART_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    lines_df = (
        reader.schema(_string_schema(header))
        .options(**options)
        .csv(paths)
        .toDF(*columns)
    )
    lines_df = lines_df.withColumn("line_no", F.col("line_no").cast("bigint")).select(
        kind.raw.columns
    )
    return _transform_sentinel_values(
        lines_df, kind, lambda text: F.substr(text, F.lit(2))
    )


def write_parts(
    lines_df: DataFrame, kind: FileKind, path: str, partition_column: str
) -> None:
    """Write rows as CSV part files, partitioned by ``partition_column``."""
    escaped_df = _transform_sentinel_values(
        lines_df, kind, lambda text: F.concat(F.lit(_NULL_SENTINEL), text)
    )
    writer = escaped_df.write.options(
        **_PART_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_LINES_PER_PART
    )
    writer.partitionBy(partition_column).csv(path)


def _string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name.replace('`', '``')}` string" for name in columns)


def _with_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file, offsetting each block by the lines in preceding blocks."""
    lines_df = raw_df.select("file_name", "_block", "_text")
    lines_df = materialize(
        lines_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    blocks_df = lines_df.groupBy("file_name", "_block").agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_lines")
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_block")
    )
    offset = 1 + cumulative_lines - F.col("_lines") - F.col("_first")
    offsets_df = materialize(
        blocks_df.select("file_name", "_block", offset.alias("_shift"))
    )
    joined_df = salted_join(lines_df, offsets_df, ["file_name", "_block"])
    return joined_df.selectExpr("file_name", "_serial + _shift AS line_no", "_text")


def _merge_multiline_rows(lines_df: DataFrame) -> DataFrame:
    """Merge multiline records into single rows, keeping the first line number of each.

    A line continues the previous row if an odd number of quotes precedes it in the file.
    """
    text = F.col("_text")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    if lines_df.filter(quote_count % 2 == 1).isEmpty():
        return lines_df
    row_start = F.when(F.coalesce("_quotes", F.lit(0)) % 2 == 0, F.col("line_no"))
    ordered_lines = order_groups(lines_df, ["file_name"], ["line_no"]).with_earlier(
        F.sum, _quotes=quote_count
    )
    with_start_df = ordered_lines.with_earlier(F.max, _start=row_start).rows
    first_line = F.coalesce(row_start, "_start").alias("line_no")
    fragment = F.struct("line_no", "_text").alias("_piece")
    grouped = materialize(
        with_start_df.select("file_name", first_line, fragment)
    ).groupBy(*LINEAGE_COLUMNS)
    _raise_on_malformed_lines(
        grouped.count().filter(F.col("count") > MAX_LINES_PER_ROW),
        "leaves a quote open",
    )
    merged_text = F.array_join(F.sort_array(F.collect_list("_piece"))["_text"], "\n")
    return materialize(grouped.agg(merged_text.alias("_text")))


def _raise_on_malformed_lines(malformed_df: DataFrame, reason: str) -> None:
    if (
        first_row := malformed_df.select(*LINEAGE_COLUMNS)
        .orderBy(*LINEAGE_COLUMNS)
        .first()
    ):
        raise UnreadableFileError(
            f"line {first_row.line_no} of {first_row.file_name} {reason}"
        )


def _transform_sentinel_values(
    lines_df: DataFrame, kind: FileKind, transform: Callable[[Column], Column]
) -> DataFrame:
    def transform_if_prefixed(text: Column) -> Column:
        return F.when(text.startswith(_NULL_SENTINEL), transform(text)).otherwise(text)

    return lines_df.withColumns(
        {field: transform_if_prefixed(F.col(field)) for field in kind.fields}
    )
