"""Write test rows as a folder of exported Parquet tables."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardwarden import schemas
from cardwarden.schemas import Table

EXPORTED_TABLES = (
    *(dimension.source for dimension in schemas.SOURCE_DIMENSIONS),
    *(kind.raw for kind in schemas.FILE_KINDS),
    *(kind.corrected for kind in schemas.FILE_KINDS),
    *schemas.HISTORY_TABLES,
    schemas.FACT_TRANSACTIONS,
    schemas.META_LOADING,
    schemas.ALERT_VERDICTS,
)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(11,2)": pa.decimal128(11, 2),
}


def write_tables(folder: Path, rows: Mapping[Table, Iterable[tuple]]) -> str:
    """Write every exported table, empty if not given. Facts omit the file and line columns."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in EXPORTED_TABLES:
        table_def = schemas.OPERATIONS if table == schemas.FACT_TRANSACTIONS else table
        fields = (field.split() for field in table_def.schema.split(", "))
        schema = pa.schema([(name, _TYPES[data_type]) for name, data_type in fields])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
        )
    return str(folder)
