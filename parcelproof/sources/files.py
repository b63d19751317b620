"""Strict CSV and JSON Lines readers that enforce the declared schemas, and lossless writers.

Spark's readers silently round decimals with excess scale, drop timestamp time zones and ignore
misspelt fields. Values are therefore read as strings and cast here, so that any lossy conversion
is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from parcelproof.functions import case, derive, literal, one_of, project
from parcelproof.sources.schemas import COLUMNS, SchemaError, decimal_places

_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "columnNameOfCorruptRecord": "malformed",
    "multiLine": "true",
    "escape": '"',
    # With a non-empty null marker, an unquoted empty field is null and "" is an empty string.
    "nullValue": "\x00null",
}

_LOSSLESS_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Gzip files are not splittable (one task reads each), so cap the file size.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}

_TYPE_PATTERNS = {
    "date": r"^\d{4}-\d\d-\d\d$",
    "timestamp_ntz": r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?$",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that reads every file once. By default Spark skips week-old files."""
    return spark.readStream.option("maxFileAge", "36500d")


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write to a new folder, preserving the microseconds and outer whitespace Spark would drop."""
    df.write.options(**_LOSSLESS_WRITE_OPTIONS).save(path, file_format)


def write_gzipped_json(df: DataFrame, path: str) -> None:
    """Write lossless JSON Lines, gzipped because every row repeats the field names."""
    df.write.options(**_LOSSLESS_WRITE_OPTIONS, **_GZIP_WRITE_OPTIONS).json(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table from CSV, raising ``SchemaError`` if any row is invalid.

    The header must list the table's columns in order.
    """
    string_schema = ", ".join(
        f"{column} string" for column in [*COLUMNS[table], "malformed"]
    )
    raw_df = spark.read.schema(string_schema).options(**_CSV_OPTIONS).csv(path)
    typed_df = _cast_and_validate(
        raw_df, table, unreadable="concat('wrong number of values: ', malformed)"
    )
    invalid_rows = typed_df.filter("problem IS NOT NULL").take(5)
    if invalid_rows:
        raise SchemaError(
            f"{path}: {'; '.join(sorted({row.problem for row in invalid_rows}))}"
        )
    return typed_df.drop("problem")


def parse_json_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse the JSON object in ``line``, adding the table's columns and a ``problem`` column.

    Missing fields are null. Strings, dates and timestamps must be JSON strings, and booleans must
    be JSON booleans; numeric values may be numbers or strings. Blank lines are skipped.
    """
    # Wrap the line in an array so that trailing content is an error instead of being ignored.
    parse_expr = "try_parse_json(concat('[', line, ']'))"
    is_known_field = one_of("name", COLUMNS[table])
    field_exprs = {
        column: f"element_at(fields, {literal(column)})" for column in COLUMNS[table]
    }
    raw_df = derive(
        lines_df.filter("trim(line) != ''"),
        objects=f"try_cast({parse_expr} AS ARRAY<MAP<STRING, VARIANT>>)",
        fields="IF(size(objects) = 1, objects[0], NULL)",
        strays=f"filter(map_keys(fields), name -> NOT {is_known_field})",
        **{
            column: f"try_cast({expr} AS STRING)"
            for column, expr in field_exprs.items()
        },
    )
    error_cases = [
        ("strays IS NULL", "'not one JSON object'"),
        ("size(strays) > 0", "concat('unknown field ', array_join(strays, ', '))"),
    ]
    for column, dtype in COLUMNS[table].items():
        if decimal_places(dtype) is None:
            expected_type = "'BOOLEAN'" if dtype == "boolean" else "'STRING'"
            is_mismatch = f"{column} IS NOT NULL AND schema_of_variant({field_exprs[column]}) != {expected_type}"
            error_expr = f"concat({literal(f'{column} is no {dtype}: ')}, to_json({field_exprs[column]}))"
            error_cases.append((is_mismatch, error_expr))
    return _cast_and_validate(raw_df, table, case(error_cases), *lines_df.columns)


def _cast_and_validate(
    raw_df: DataFrame, table: str, unreadable: str, *passthrough_columns: str
) -> DataFrame:
    """Cast strings to the declared types and add ``problem``, which is null for valid rows."""
    cast_exprs, error_exprs = {}, []
    for column, dtype in COLUMNS[table].items():
        typed_column = f"typed_{column}"
        cast_exprs[typed_column] = f"try_cast({column} AS {dtype})"
        is_valid = f"{typed_column} IS NOT NULL"
        if dtype in _TYPE_PATTERNS:
            is_valid += f" AND {column} RLIKE {literal(_TYPE_PATTERNS[dtype])}"
        if decimal_places(dtype):
            is_valid = f"{typed_column} = try_cast({column} AS DECIMAL(38, 20))"
        if dtype != "string":
            error_expr = f"concat({literal(f'{column} is no {dtype}: ')}, {column})"
            error_exprs.append(f"IF({is_valid}, NULL, {error_expr})")
    return project(
        derive(raw_df, **cast_exprs),
        *passthrough_columns,
        **dict(zip(COLUMNS[table], cast_exprs)),
        problem=f"coalesce({unreadable}, {', '.join(error_exprs)})",
    )
