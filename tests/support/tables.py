"""Write Parquet input tables from Python dictionaries."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelproof.sources.schemas import COLUMNS

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
}


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Cast rows to the table's schema. Values may be strings, and missing values become null."""
    unknown_columns = {column for row in rows for column in row} - set(COLUMNS[table])
    assert not unknown_columns, f"{table} has no column {unknown_columns}"
    columns = {}
    for column, data_type in COLUMNS[table].items():
        if data_type.startswith("decimal"):
            arrow_type, convert = (
                pa.decimal128(*map(int, data_type[8:-1].split(","))),
                Decimal,
            )
        else:
            arrow_type, convert = _TYPES[data_type]
        values = [row.get(column) for row in rows]
        columns[column] = pa.array(
            [None if v is None else convert(v) for v in values], arrow_type
        )
    return pa.table(columns)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)
