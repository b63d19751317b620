"""Run data quality checks on an audit, then log, store or raise the failures."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from parcelproof.audit.relations import LAYERS, Audit
from parcelproof.concurrency import parallel_map
from parcelproof.functions import stack
from parcelproof.quality import accounting
from parcelproof.quality.catalog import ALL_CHECKS
from parcelproof.quality.checks import Assertion, Check, run_checks
from parcelproof.sources.folders import materialize
from parcelproof.sources.tables import StoredTable

log = logging.getLogger(__name__)

_LAYER_BY_RELATION = {
    relation: layer for layer, relations in LAYERS.items() for relation in relations
}


class ChecksFailed(Exception):
    """Raised when at least one check has failing records."""


class QualityReport:
    """Check results for an audit. The checks run once, on first access.

    A failed check does not stop the run or filter rows: every check sees its full relation, and the
    caller decides how to handle failures.
    """

    def __init__(self, audit: Audit, checks: Sequence[Check] = ALL_CHECKS):
        self._audit = audit
        self._checks = checks

    @property
    def rows(self) -> DataFrame:
        """One row per check: relation, column_name, check_name, failures and passed."""
        return self._outcomes.filter("check_name != 'row_count'")

    @property
    def row_counts(self) -> DataFrame:
        """The ``row_count`` of each checked ``relation``, computed in the same scans."""
        counts_df = self._outcomes.filter("check_name = 'row_count'")
        return counts_df.selectExpr("relation", "failures AS row_count")

    @cached_property
    def failures(self) -> dict[Check, int]:
        """The failure count of each failed check."""
        failures_by_key = {
            tuple(row[:3]): row.failures
            for row in self.rows.filter("NOT passed").collect()
        }
        keyed_checks = (
            (check, (check.relation, check.column, check.name))
            for check in self._checks
        )
        return {
            check: failures_by_key[key]
            for check, key in keyed_checks
            if key in failures_by_key
        }

    @property
    def passed(self) -> bool:
        return not self.failures

    def offending_records(self, check: Check) -> DataFrame:
        """Return the rows that fail a check, with all their columns."""
        return check.offending_records(self._relation)

    def store_offending_records(self, folder: str) -> None:
        """Write each failed check's records to the table ``<relation>.<column>.<check>``."""
        spark = self.rows.sparkSession

        def write_records(check: Check) -> None:
            table_name = (
                f"{check.relation}.{check.column.replace('*', 'all')}.{check.name}"
            )
            StoredTable(spark, f"{folder}/{table_name}").replace(
                self.offending_records(check)
            )

        parallel_map(spark, write_records, self.failures)

    def log_failures(self) -> None:
        if self.failures:
            log.warning("%s", self)

    def raise_if_failed(self) -> None:
        if self.failures:
            raise ChecksFailed(str(self))

    def __str__(self) -> str:
        summary = f"{len(self.failures)} of {len(self._checks)} checks failed"
        details = (
            f"{check.relation}.{check.column} {check.name}: {count}"
            for check, count in self.failures.items()
        )
        return "\n  ".join([summary, *details])

    @cached_property
    def _outcomes(self) -> DataFrame:
        """Run the checks as one job per layer, so relations in a layer reuse shuffles."""
        relations = dict.fromkeys(check.relation for check in self._checks)
        row_count_checks = [
            Assertion(name, "*", "row_count", name, violated="true")
            for name in relations
        ]
        checks_by_layer = defaultdict(list)
        for check in [*self._checks, *row_count_checks]:
            checks_by_layer[_LAYER_BY_RELATION[check.relation]].append(check)

        def run_layer(checks: Sequence[Check]) -> DataFrame:
            return materialize(run_checks(checks, self._relation))

        spark = self._relation(self._checks[0].relation).sparkSession
        return stack(parallel_map(spark, run_layer, checks_by_layer.values()))

    @cached_property
    def _shared(self) -> Audit:
        layers = {_LAYER_BY_RELATION[check.relation] for check in self._checks}
        should_share_aggregates = {"intermediate", "marts"} <= layers
        return (
            self._audit.sharing_aggregates() if should_share_aggregates else self._audit
        )

    @cached_property
    def _audited(self) -> Audit:
        return self._shared.computed_once()

    def _relation(self, name: str) -> DataFrame:
        is_result = name in (*LAYERS["marts"], accounting.RECOVERY_CONSERVED.source)
        audit = self._audited if is_result else self._shared
        if name == accounting.INVOICE_RECONCILIATION.source:
            return accounting.reconcile_invoice_lines(
                audit.invoice_lines, audit.clean_fee_lines
            )
        if name == accounting.RECOVERY_CONSERVED.source:
            return accounting.recovery_totals(
                audit.shipment_audit, audit.dispute_findings
            )
        return audit.relation(name)
