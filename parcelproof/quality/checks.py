"""Data quality check types and a runner that evaluates them in one scan per relation.

For each row, a check emits either a value to count or null. All non-null values are counted in one
aggregation, and each check type derives its failure count from the result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from parcelproof.functions import case, literal, one_of, project, stack, summarize
from parcelproof.operators.joins import lookup_join

RelationResolver = Callable[[str], DataFrame]

# Failure metrics, aggregated over the values a check emits. Each check selects one via ``tally``.
_METRIC_EXPRS = {
    "row_total": "sum(record_count)",
    "value_total": "count(*)",
    "repeated_values": "count_if(record_count > 1)",
    "orphan_rows": "sum(IF(has_parent, 0, record_count))",
}


class Probe(NamedTuple):
    """A SQL expression over a relation. A check counts its non-null values."""

    relation: str
    value: str
    is_parent: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """A constraint on one column of a relation, or on the whole relation (column ``*``)."""

    relation: str
    column: str

    name: ClassVar[str]
    tally: ClassVar[str]

    def probes(self) -> list[Probe]:
        return [Probe(self.relation, self.column)]

    @abstractmethod
    def offending_records(self, get_relation: RelationResolver) -> DataFrame:
        """Return the rows that fail the check, with all their columns."""


class NotNull(Check):
    """Counts one failure per row where the column is null."""

    name = "not_null"
    tally = "row_total"

    def probes(self) -> list[Probe]:
        return [Probe(self.relation, f"IF({self.column} IS NULL, '', NULL)")]

    def offending_records(self, get_relation: RelationResolver) -> DataFrame:
        return get_relation(self.relation).filter(f"{self.column} IS NULL")


class Unique(Check):
    """Counts one failure per non-null value that appears in more than one row."""

    name = "unique"
    tally = "repeated_values"

    def offending_records(self, get_relation: RelationResolver) -> DataFrame:
        df = get_relation(self.relation)
        duplicates_df = summarize(df, [self.column], copies="count(*)").filter(
            "copies > 1"
        )
        return lookup_join(df, duplicates_df, [self.column], "left_semi").selectExpr(
            *df.columns
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct non-null value that is not in ``values``."""

    values: tuple

    name = "accepted_values"
    tally = "value_total"

    def probes(self) -> list[Probe]:
        accepted_expr = one_of(self.column, self.values)
        return [Probe(self.relation, f"IF({accepted_expr}, NULL, {self.column})")]

    def offending_records(self, get_relation: RelationResolver) -> DataFrame:
        return get_relation(self.relation).filter(
            f"NOT {one_of(self.column, self.values)}"
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose non-null foreign key has no match in ``parent``.

    The key column must have the same name in both relations.
    """

    parent: str

    name = "relationships"
    tally = "orphan_rows"

    def probes(self) -> list[Probe]:
        return [
            Probe(self.relation, self.column),
            Probe(self.parent, self.column, is_parent=True),
        ]

    def offending_records(self, get_relation: RelationResolver) -> DataFrame:
        df = get_relation(self.relation).filter(f"{self.column} IS NOT NULL")
        parent_keys_df = get_relation(self.parent).selectExpr(self.column).distinct()
        return lookup_join(df, parent_keys_df, [self.column], "left_anti").selectExpr(
            *df.columns
        )


@dataclass(frozen=True)
class Assertion(Check):
    """Counts one failure per row of ``source`` that matches the ``violated`` predicate."""

    title: str
    source: str
    violated: str

    tally = "row_total"

    @property
    def name(self) -> str:
        return self.title

    def probes(self) -> list[Probe]:
        return [Probe(self.source, f"IF({self.violated}, '', NULL)")]

    def offending_records(self, get_relation: RelationResolver) -> DataFrame:
        return get_relation(self.source).filter(self.violated)


def run_checks(checks: Sequence[Check], get_relation: RelationResolver) -> DataFrame:
    """Return one row per check with its ``failures`` count, including checks that pass."""
    metrics_df = summarize(
        _count_values(checks, get_relation), ["check_id"], **_METRIC_EXPRS
    )
    failures_expr = case(
        (f"tally = {literal(metric)}", metric) for metric in _METRIC_EXPRS
    )
    return project(
        _build_check_metadata(metrics_df.sparkSession, checks).join(
            metrics_df, "check_id", "left"
        ),
        "relation",
        "column_name",
        "check_name",
        failures=f"coalesce({failures_expr}, 0)",
        passed="failures = 0",
    )


def get_failing_values(
    checks: Sequence[Check], get_relation: RelationResolver
) -> DataFrame:
    """Return each ``value`` emitted by the checks, as a string, with its ``record_count``."""
    counts_df = _count_values(checks, get_relation)
    return project(
        counts_df,
        relation=f"array({', '.join(literal(check.relation) for check in checks)})[check_id]",
        column_name=f"array({', '.join(literal(check.column) for check in checks)})[check_id]",
        value="value",
        record_count="record_count",
    )


def _build_check_metadata(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    values_sql = ", ".join(
        f"({', '.join(map(literal, (check_id, check.relation, check.column, check.name, check.tally)))})"
        for check_id, check in enumerate(checks)
    )
    return spark.sql(
        f"VALUES {values_sql} AS checks(check_id, relation, column_name, check_name, tally)"
    )


def _count_values(checks: Sequence[Check], get_relation: RelationResolver) -> DataFrame:
    probes_by_relation = defaultdict(list)
    for check_id, check in enumerate(checks):
        for probe in check.probes():
            probes_by_relation[probe.relation].append((check_id, probe))
    values_df = stack(
        _evaluate_probes(get_relation(name), probes)
        for name, probes in probes_by_relation.items()
    )
    return summarize(
        values_df,
        ["check_id", "value"],
        record_count="count_if(NOT is_parent)",
        has_parent="bool_or(is_parent)",
    )


def _evaluate_probes(df: DataFrame, probes: Sequence[tuple[int, Probe]]) -> DataFrame:
    values_sql = ", ".join(f"CAST({probe.value} AS STRING)" for _, probe in probes)
    exploded_df = df.selectExpr(f"posexplode(array({values_sql})) AS (probe, value)")
    return project(
        exploded_df.filter("value IS NOT NULL"),
        "value",
        check_id=f"array({', '.join(str(check_id) for check_id, _ in probes)})[probe]",
        is_parent=f"array({', '.join(str(probe.is_parent) for _, probe in probes)})[probe]",
    )
