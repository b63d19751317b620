"""Helpers for aliased projections and aggregations, SQL literals and predicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns and add derived ones, which may reference earlier aliases."""
    return rows.selectExpr(*kept, *_alias_expressions(expressions))


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add derived columns, keeping all existing ones."""
    return project(rows, "*", **expressions)


def keep(rows: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, for complex derived columns such as the audit status.

    Spark would push a plain filter below the projections, inlining their expressions once per
    column reference. It cannot push a filter past the generator that produces its input.
    """
    return (
        derive(rows, _kept=f"explode(array({condition}))").filter("_kept").drop("_kept")
    )


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by the ``keys`` expressions and aggregate, or aggregate globally if there are none."""
    return rows.groupBy(*map(expr, keys)).agg(
        *map(expr, _alias_expressions(aggregations))
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def literal(value: str | int | Decimal | date | datetime) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` values."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no exact SQL literal for {value!r}")


def one_of(expression: str, values: Iterable) -> str:
    """Build an ``IN`` predicate from Python values, or ``false`` if there are none."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def flag(condition: str) -> str:
    """Treat a null condition as false so that missing data does not set a flag."""
    return f"(({condition}) IS TRUE)"


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from (condition, value) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def nulls_last(*columns: str) -> str:
    """Build struct fields that sort by the given columns in ascending order with nulls last."""
    return ", ".join(f"{column} IS NULL AS no_{column}, {column}" for column in columns)
