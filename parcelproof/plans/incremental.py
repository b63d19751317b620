"""Incremental updates that merge new data into stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from parcelproof.audit.cleaning import drop_null_tracking_ids
from parcelproof.audit.relations import Audit
from parcelproof.functions import (
    case,
    derive,
    money,
    normalize_tracking_id,
    project,
    stack,
    summarize,
    zero_sum,
)
from parcelproof.operators.joins import apply_bloom_filter, key_join
from parcelproof.sources.folders import materialized, scratch_scope
from parcelproof.sources.tables import Step, StoredTable

_EVIDENCE_RELATIONS = ("clean_scans", "invoice_lines", "clean_fee_lines")
_OUTCOME_COLUMNS = ("audit_status", "total_recoverable_usd")
_CHANGE_TYPES = (
    ("old IS NULL", "'INSERTED'"),
    ("new IS NULL", "'DELETED'"),
    ("is_updated", "'UPDATED'"),
)
_CLAIM_STATES = (
    ("new_recoverable_usd IS NULL", "'WITHDRAWN'"),
    ("old_recoverable_usd IS NULL", "'NEW'"),
    ("old_recoverable_usd != new_recoverable_usd", "'REVISED'"),
)


def reaudit_batch(
    audit_table: StoredTable,
    audit: Audit,
    batch: Iterable[DataFrame],
    step: Step | None = None,
) -> None:
    """Update the audit table for the tracking ids in a batch of new raw rows.

    ``audit`` must read all rows, including the batch. Only the affected ids are audited and
    written. The operation is idempotent.
    """
    with materialized(extract_tracking_ids(batch).distinct()) as affected_ids:
        reaudit_ids(audit_table, audit, affected_ids, covering=affected_ids, step=step)


def extract_tracking_ids(batch: Iterable[DataFrame]) -> DataFrame:
    """Return the normalized tracking id of each raw row that has one."""
    return stack(
        project(
            drop_null_tracking_ids(raw_df),
            tracking_id=normalize_tracking_id("tracking_id"),
        )
        for raw_df in batch
    )


def reaudit_ids(
    audit_table: StoredTable,
    audit: Audit,
    tracking_ids: DataFrame,
    covering: DataFrame,
    step: Step | None = None,
) -> None:
    """Upsert the audit results for ``tracking_ids`` and delete the remaining ids in ``covering``.

    A Bloom filter drops rows for other ids before the shuffles. Its few false positives are
    removed by the joins to the requested parcels.
    """
    if audit_table.version().includes(step):
        return
    full_audit = Audit(audit.inputs, audit.settings)
    candidates = {
        name: apply_bloom_filter(full_audit.relation(name), tracking_ids)
        for name in _EVIDENCE_RELATIONS
    }
    with scratch_scope(audit_table.spark):
        filtered_audit = full_audit.using(**candidates).sharing_aggregates()
        parcels = filtered_audit.parcels.repartition("tracking_id").join(
            tracking_ids, "tracking_id"
        )
        audit_table.merge(
            filtered_audit.using(parcels=parcels).shipment_audit, covering, step
        )


def audit_changes(
    before: DataFrame, after: DataFrame, merged_ids: DataFrame | None = None
) -> DataFrame:
    """Diff two versions of the shipment audit and return each parcel's change type and outcomes.

    Pass ``merged_ids``, the tracking ids merged between versions, to limit the full-row shuffle to
    those ids.
    """

    def join_versions(
        old: DataFrame, new: DataFrame, columns: Iterable[str], how: str
    ) -> DataFrame:
        row_struct = f"struct({', '.join(columns)})"
        return project(old, "tracking_id", old=row_struct).join(
            project(new, "tracking_id", new=row_struct), "tracking_id", how
        )

    candidates = (
        df if merged_ids is None else apply_bloom_filter(df, merged_ids)
        for df in (before, after)
    )
    updated = join_versions(*candidates, before.columns, "inner").filter("old != new")
    compared = join_versions(before, after, _OUTCOME_COLUMNS, "full").join(
        project(updated, "tracking_id", is_updated="true"), "tracking_id", "left"
    )
    return project(
        compared,
        "tracking_id",
        change_type=case(_CHANGE_TYPES, otherwise="'UNCHANGED'"),
        **{
            f"{side}_{column}": f"{side}.{column}"
            for column in _OUTCOME_COLUMNS
            for side in ("old", "new")
        },
    )


def upsert_revisions(table: StoredTable, batch: DataFrame) -> None:
    """Upsert each key's latest row if the key is new or its ``revision`` exceeds the stored one.

    A replayed or out-of-order batch therefore never overwrites a correction.
    """
    keys = list(table.layout.key)
    value_cols = ", ".join(
        column for column in batch.columns if column not in (*keys, "revision")
    )
    latest = summarize(batch, keys, line=f"max(struct(revision, {value_cols}))")
    updates = latest.selectExpr(*keys, "line.*")
    if table.exists():
        existing = project(table.read(), *keys, stored_revision="revision")
        updates = key_join(
            updates, existing, keys, "left_anti", where="stored_revision >= revision"
        )
    table.merge(updates.selectExpr(*batch.columns))


def merge_into_ledger(
    ledger: StoredTable, findings: DataFrame, run_number: int
) -> None:
    """Record each claim's state after an audit run: new, revised, standing or withdrawn.

    Findings are compared with the last merged run. Claims are never deleted, and the merge is a
    no-op unless ``run_number`` is greater than that of the last run.
    """
    claim_keys = ["anomaly_id", "tracking_id", "anomaly_code"]
    current = project(findings, *claim_keys, new_recoverable_usd="recoverable_usd")
    if ledger.exists():
        open_claims = ledger.read().filter("claim_state != 'WITHDRAWN'")
        previous = project(
            open_claims,
            *claim_keys,
            was="claim_state",
            old_recoverable_usd="new_recoverable_usd",
        )
        compared = previous.join(current, claim_keys, "full")
    else:
        compared = derive(
            current, was="STRING(NULL)", old_recoverable_usd=money("NULL")
        )
    classified = derive(
        compared, claim_state=case(_CLAIM_STATES, otherwise="'STANDING'")
    )
    entries = project(
        classified.filter("claim_state != 'STANDING' OR was != 'STANDING'"),
        *claim_keys,
        "claim_state",
        "old_recoverable_usd",
        "new_recoverable_usd",
        change_usd=zero_sum("new_recoverable_usd", "-old_recoverable_usd"),
    )
    ledger.merge(entries, step=Step("audit run", run_number))
