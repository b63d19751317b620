"""Point-in-time reconstruction of the audit for earlier dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from parcelproof.audit.cleaning import drop_null_tracking_ids
from parcelproof.audit.relations import Audit
from parcelproof.functions import (
    case,
    derive,
    literal,
    normalize_tracking_id,
    project,
    stack,
    summarize,
)
from parcelproof.operators.joins import lookup_join
from parcelproof.sources.folders import materialize
from parcelproof.sources.inputs import Inputs
from parcelproof.sources.schemas import EVENT_TIME_COLUMNS, RAW_TABLES, SCANS

QUARTER_STARTS = (
    date(2026, 1, 1),
    date(2026, 4, 1),
    date(2026, 7, 1),
    date(2026, 10, 1),
    date(2027, 1, 1),
)

_DATE_WIDTH = len("yyyy-mm-dd")


def known_before(table: str, cutoff: date) -> str:
    """Return a SQL predicate for rows dated strictly before ``cutoff`` (null for undated rows)."""
    return f"DATE({EVENT_TIME_COLUMNS[table]}) < {literal(cutoff)}"


def inputs_as_of(inputs: Inputs, cutoff: date) -> Inputs:
    """Filter the raw tables to rows dated before ``cutoff``. Contract tables are not filtered."""
    return inputs.replacing(
        {
            table: inputs[table].filter(known_before(table, cutoff))
            for table in RAW_TABLES
        }
    )


def status_history(
    audit: Audit, snapshot_dates: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Build an SCD Type 2 history of each parcel's status and recoverable amount.

    A period ends on the first snapshot date on which either value differs or a conflicting scan
    has removed the parcel; ``valid_to_date`` is null if there is no such date.

    A parcel can change only in a snapshot that has new rows for it. Each such (date, parcel) pair
    gets a synthetic tracking id, and all pairs are audited in a single run. The cost therefore
    scales with the number of changes, not the number of snapshots.
    """
    dated = {
        table: _with_first_snapshot_date(
            audit.inputs[table], table, sorted(snapshot_dates)
        )
        for table in RAW_TABLES
    }
    events = stack(
        project(df, "parcel", "known_on", is_scan=str(table == SCANS))
        for table, df in dated.items()
    )
    by_parcel = summarize(
        events, ["parcel"], days="collect_set(known_on)", scanned="max(is_scan)"
    )
    change_dates = materialize(by_parcel.filter("scanned").drop("scanned"))

    def explode_snapshots(df: DataFrame) -> DataFrame:
        exploded = derive(
            lookup_join(df, change_dates, ["parcel"]), day="explode(days)"
        )
        return derive(
            exploded.filter("day >= known_on"), tracking_id="concat(day, parcel)"
        )

    snapshots = audit.inputs.replacing(
        {table: explode_snapshots(df) for table, df in dated.items()}
    )
    results = project(
        Audit(snapshots, audit.settings).shipment_audit,
        parcel=f"substring(tracking_id, {_DATE_WIDTH + 1})",
        day=f"DATE(left(tracking_id, {_DATE_WIDTH}))",
        verdict="struct(audit_status, total_recoverable_usd)",
    )
    timeline = project(change_dates, "parcel", day="explode(days)")
    window = "OVER (PARTITION BY parcel ORDER BY day)"
    with_previous = derive(
        timeline.join(results, ["parcel", "day"], "left"),
        previous=f"lag(verdict) {window}",
    )
    periods = derive(
        with_previous.filter("NOT verdict <=> previous"), until=f"lead(day) {window}"
    )
    return periods.filter("verdict IS NOT NULL").selectExpr(
        "parcel AS tracking_id",
        "day AS valid_from_date",
        "until AS valid_to_date",
        "verdict.*",
    )


def _with_first_snapshot_date(
    raw_df: DataFrame, table: str, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return rows visible in any snapshot, with the first such date and normalized tracking id."""
    dated = derive(
        drop_null_tracking_ids(raw_df),
        parcel=normalize_tracking_id("tracking_id"),
        known_on=case(
            (known_before(table, cutoff), literal(cutoff)) for cutoff in snapshot_dates
        ),
    )
    return dated.filter(known_before(table, snapshot_dates[-1])).drop("tracking_id")
