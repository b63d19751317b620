"""Find the records and values that fail data quality checks so they can be corrected."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from parcelproof.functions import literal, project, stack
from parcelproof.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    RelationResolver,
    Unique,
    get_failing_values,
)


def find_missing_values(
    checks: Sequence[Check], get_relation: RelationResolver
) -> DataFrame:
    """Return one row per record and null required column. A record's ID is its first column."""
    required_by_relation = defaultdict(list)
    for check in checks:
        if isinstance(check, NotNull):
            required_by_relation[check.relation].append(check.column)
    return stack(
        _find_missing_in_relation(name, get_relation(name), columns)
        for name, columns in required_by_relation.items()
    )


def find_duplicate_keys(
    checks: Sequence[Check], get_relation: RelationResolver
) -> DataFrame:
    """Return duplicate values in columns that should be unique."""
    counts_df = get_failing_values(
        [check for check in checks if isinstance(check, Unique)], get_relation
    )
    return counts_df.filter("record_count > 1").withColumnRenamed("value", "key_value")


def find_unaccepted_values(
    checks: Sequence[Check], get_relation: RelationResolver
) -> DataFrame:
    """Return each value that is not among its column's accepted values, with its row count."""
    value_checks = [check for check in checks if isinstance(check, AcceptedValues)]
    return get_failing_values(value_checks, get_relation).withColumnRenamed(
        "value", "found_value"
    )


def find_orphan_records(
    checks: Mapping[str, Check], get_relation: RelationResolver, *columns: str
) -> DataFrame:
    """Return a relation's orphan records, with one labeled row per violated relationship."""
    return stack(
        check.offending_records(get_relation).selectExpr(
            f"{literal(label)} AS missing_parent", *columns
        )
        for label, check in checks.items()
    )


def _find_missing_in_relation(
    relation: str, df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    id_column = df.columns[0]
    columns = [column for column in required_columns if column != id_column]
    null_columns_sql = ", ".join(
        f"IF({column} IS NULL, {literal(column)}, NULL)" for column in columns
    )
    return project(
        df.filter(" OR ".join(f"{column} IS NULL" for column in columns)),
        relation=literal(relation),
        column_name=f"explode(array({null_columns_sql}))",
        record_id=f"CAST({id_column} AS STRING)",
        tracking_id="tracking_id",
    ).filter("column_name IS NOT NULL")
