"""Exact data profiles for reconciling a table against its source system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from parcelproof.functions import literal, project, stack, summarize


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per table column, plus total characters for strings."""
    group_keys = ["table_name", "position"]
    unpivoted_df = stack(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"posexplode(array({', '.join(_cast_to_strings(df))})) AS (position, value)",
        )
        for name, df in tables.items()
    )
    stats_df = summarize(
        summarize(unpivoted_df, [*group_keys, "value"], copies="count(*)"),
        group_keys,
        cells="sum(copies)",
        nulls="sum(IF(value IS NULL, copies, 0))",
        different="count(value)",
        characters="sum(length(value) * copies)",
    )
    values_sql = ", ".join(
        f"({literal(name)}, {position}, {literal(column)}, {dtype == 'string'})"
        for name, df in tables.items()
        for position, (column, dtype) in enumerate(df.dtypes)
    )
    metadata_df = unpivoted_df.sparkSession.sql(
        f"VALUES {values_sql} AS columns(table_name, position, column_name, is_text)"
    )
    return project(
        metadata_df.join(stats_df, group_keys, "left"),
        "table_name",
        "column_name",
        row_count="coalesce(cells, 0)",
        null_count="coalesce(nulls, 0)",
        distinct_count="coalesce(different, 0)",
        total_characters="IF(is_text, coalesce(characters, 0), NULL)",
    )


def serialize_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize each table's rows as pipe-delimited strings, for comparing contract versions."""

    def build_row_expr(df: DataFrame) -> str:
        values_sql = ", ".join(
            f"coalesce({expr}, 'NULL')" for expr in _cast_to_strings(df)
        )
        return f"concat_ws('|', {values_sql})"

    return stack(
        project(df, table_name=literal(name), row_text=build_row_expr(df))
        for name, df in tables.items()
    )


def _cast_to_strings(df: DataFrame) -> list[str]:
    return [f"CAST({column} AS STRING)" for column in df.columns]
