"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.functions import project


def quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def pack_row_struct(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Nest all columns in a ``row`` struct and add the ``computed`` columns alongside it."""
    return project(rows, "struct(*) AS row", **computed)


def unpack_row_struct(rows: DataFrame, /, **results: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns with the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return project(
        rows, *(f"row.{quote_identifier(name)}" for name in passthrough_cols), **results
    )
