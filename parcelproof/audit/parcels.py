"""Deduplicate warehouse scans into one record per parcel.

A tracking ID is treated as a parcel only if all its scans are identical. If they conflict, for
example after a reweigh or label reuse, an invoice cannot be matched to a specific scan, so the ID
is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.functions import project, summarize
from parcelproof.operators.joins import semi_join
from parcelproof.sources.folders import materialize

_ALL_SCANS_MATCH = "scan.digest = highest_digest"


def deduplicate_scans(scans: DataFrame) -> DataFrame:
    """Return one row per tracking ID, excluding IDs with conflicting scans."""
    return (
        _versions(scans)
        .filter(_ALL_SCANS_MATCH)
        .selectExpr("tracking_id", "scan.*")
        .drop("digest")
    )


def find_conflicting_scans(scans: DataFrame) -> DataFrame:
    """Return all scans, including duplicates, for tracking IDs with conflicting scans."""
    conflicting_ids = (
        _versions(scans).filter(f"NOT {_ALL_SCANS_MATCH}").selectExpr("tracking_id")
    )
    return semi_join(scans, materialize(conflicting_ids))


def summarize_conflicts(conflicting_scans: DataFrame) -> DataFrame:
    """Aggregate scan, version and package counts, plus time and weight ranges, per tracking ID."""
    versions = summarize(
        conflicting_scans, conflicting_scans.columns, copies="count(*)"
    )
    return summarize(
        versions,
        ["tracking_id"],
        scan_count="sum(copies)",
        version_count="count(*)",
        package_count="count(DISTINCT package_id)",
        first_scan_timestamp="min(scan_timestamp)",
        last_scan_timestamp="max(scan_timestamp)",
        min_weight_lbs="min(actual_scale_weight_lbs)",
        max_weight_lbs="max(actual_scale_weight_lbs)",
    )


def scan_digest(scans: DataFrame) -> str:
    """Build a SQL expression for a 64-bit hash of a cleaned scan's non-key columns."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    return f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in _values(scans))})"


def _values(scans: DataFrame) -> list[str]:
    return [column for column in scans.columns if column != "tracking_id"]


def _versions(scans: DataFrame) -> DataFrame:
    """Return the ``scan`` struct with the lowest hash, and the highest hash, per tracking ID.

    Both support partial aggregation, so each task shuffles one row per ID regardless of scan count.
    """
    scan_struct = f"struct({scan_digest(scans)} AS digest, {', '.join(_values(scans))})"
    hashed_scans = project(scans, "tracking_id", scan=scan_struct)
    return summarize(
        hashed_scans,
        ["tracking_id"],
        highest_digest="max(scan.digest)",
        scan="min(scan)",
    )
