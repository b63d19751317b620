"""Root cause reports: carrier billing patterns that explain the audit findings."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from parcelproof.audit import gates
from parcelproof.audit.anomalies import ANOMALIES
from parcelproof.audit.contract import (
    RATE_KEYS,
    WEIGHT_TIER,
    billable_weight,
    dimensional_weight,
    round_up_weight,
)
from parcelproof.audit.relations import Audit
from parcelproof.functions import keep, literal, money, project, summarize, zero_sum
from parcelproof.operators.ranges import range_lookup
from parcelproof.sources.folders import materialize

# Cubic inches per pound in the carrier's published tariff.
RETAIL_DIVISOR = 139

SEGMENT_COLUMNS = (
    "origin_warehouse",
    "service_level",
    "zone",
    "billable_weight_basis",
    "primary_source_channel",
)


def retail_divisor_abuse(
    audit: Audit, retail_divisor: int = RETAIL_DIVISOR
) -> DataFrame:
    """Return parcels billed at exactly the higher weight computed with the retail divisor."""
    measured = audit.weight_checked.filter(
        "package_volume_cuin IS NOT NULL AND dim_divisor IS NOT NULL"
    )
    return project(
        measured,
        "tracking_id",
        "dim_divisor",
        "rating_weight_lbs",
        retail_dim_weight_lbs=dimensional_weight(
            "package_volume_cuin", literal(retail_divisor)
        ),
        retail_rating_weight_lbs=round_up_weight(
            billable_weight("retail_dim_weight_lbs")
        ),
        billed_weight_lbs="billed_weight_lbs",
        excess_lbs="retail_rating_weight_lbs - rating_weight_lbs",
    ).filter("billed_weight_lbs = retail_rating_weight_lbs AND excess_lbs > 0")


def early_rate_increase(audit: Audit) -> DataFrame:
    """Return overcharged parcels whose billed rate exactly matches a future rate card."""
    rates = audit.inputs["rate_card"].drop("expiration_date")
    matched = range_lookup(
        audit.rate_checked.filter("is_base_rate_overcharge"),
        rates.withColumnRenamed("contract_base_rate_usd", "billed_base_rate_usd"),
        [*RATE_KEYS, "billed_base_rate_usd"],
        [WEIGHT_TIER],
        {"priced_so_from": "matches.effective_date"},
    )
    return project(
        matched,
        "tracking_id",
        "scan_date",
        future_effective_date="array_min(filter(priced_so_from, day -> day > scan_date))",
        days_early="datediff(future_effective_date, scan_date)",
        contract_base_rate_usd="contract_base_rate_usd",
        billed_base_rate_usd="billed_base_rate_usd",
        base_rate_variance_usd="base_rate_variance_usd",
    ).filter("future_effective_date IS NOT NULL")


def overcharge_breakdown(audit: Audit) -> DataFrame:
    """Split each base-rate overcharge into weight, zone, service and price effects.

    The parcel is repriced on the contract rate card, replacing its actual values with the billed
    values one at a time. ``price_effect_usd`` is the residual that the rate card cannot explain.
    A billed value with no matching rate has zero effect and is reverted before the next step.
    """
    substitutions = {
        "weight": ("rating_weight_lbs", round_up_weight("billed_weight_lbs")),
        "zone": ("zone", "zone_billed"),
        "service": ("service_level", "service_level_billed"),
    }
    billed = audit.with_primary_charge(
        audit.contract.price_base(audit.parcels),
        *(
            "billed_weight_lbs",
            "zone_billed",
            "service_level_billed",
            "billed_base_rate_usd",
        ),
    )
    parcels = gates.base_rate(billed, audit.settings).filter("is_base_rate_overcharge")
    effects, rate_expr = {}, "contract_base_rate_usd"
    for name, (col, billed_expr) in substitutions.items():
        overrides = {
            "as_measured": F.col(col),
            col: expr(f"coalesce({billed_expr}, {col})"),
        }
        outputs = {f"{name}_rate": "best.contract_base_rate_usd"}
        rated = audit.contract.match_rates(
            parcels.withColumns(overrides), "scan_date", **outputs
        )
        parcels = rated.withColumn(
            col, expr(f"IF({name}_rate IS NULL, as_measured, {col})")
        )
        effects[f"{name}_effect_usd"] = zero_sum(f"{name}_rate - {rate_expr}")
        rate_expr = f"coalesce({name}_rate, {rate_expr})"
    return project(
        parcels,
        "tracking_id",
        "primary_invoice_number",
        "base_rate_variance_usd",
        **effects,
        price_effect_usd=money(f"billed_base_rate_usd - {rate_expr}"),
    )


def fuel_week_drift(audit: Audit) -> DataFrame:
    """Return parcels overcharged for fuel at the invoice week's index, not the scan week's."""
    billed_columns = ("billed_base_rate_usd", "billed_fuel_surcharge_usd")
    billed = audit.with_primary_charge(audit.parcels, *billed_columns)
    for name, col in (
        ("scan_week_pct", "scan_date"),
        ("invoice_week_pct", "primary_invoice_date"),
    ):
        billed = audit.contract.match_fuel_weeks(
            billed, col, **{name: "best.fuel_surcharge_pct"}
        )

    def surcharge_expr(pct_col: str) -> str:
        return money(f"billed_base_rate_usd * {pct_col}")

    matches_invoice_week = (
        f"billed_fuel_surcharge_usd = {surcharge_expr('invoice_week_pct')}"
    )
    return project(
        billed.filter(f"billed_base_rate_usd > 0 AND {matches_invoice_week}"),
        "tracking_id",
        "scan_date",
        "primary_invoice_date",
        "scan_week_pct",
        "invoice_week_pct",
        "billed_fuel_surcharge_usd",
        drift_usd=money(
            f"billed_fuel_surcharge_usd - {surcharge_expr('scan_week_pct')}"
        ),
    ).filter("drift_usd > 0")


def restated_deliveries(audit: Audit) -> DataFrame:
    """Return parcels with conflicting delivery times, flagging conflicts that affect a refund."""
    conflicts = summarize(
        audit.invoice_lines,
        ["tracking_id"],
        reported_time_count="count(DISTINCT delivery_timestamp)",
        earliest_delivery_timestamp="min(delivery_timestamp)",
        latest_delivery_timestamp="max(delivery_timestamp)",
    ).filter("reported_time_count > 1")
    grace_minutes = audit.settings.sla_grace_minutes
    return project(
        audit.delivery_checked.join(conflicts, "tracking_id"),
        "tracking_id",
        "guaranteed_delivery_timestamp",
        *conflicts.columns[1:],
        "actual_delivery_timestamp",
        is_refund_at_stake=(
            f"{gates.is_refundable(grace_minutes, 'latest_delivery_timestamp')} "
            f"AND NOT {gates.is_late(grace_minutes, 'earliest_delivery_timestamp')}"
        ),
    )


def anomaly_drivers(
    audit: Audit,
    min_parcels: int = 30,
    min_flagged: int = 5,
    min_lift: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Return segments where a reason code has high lift over all clean and anomalous parcels.

    A segment is a combination of values for one to three of ``SEGMENT_COLUMNS``. Parcels are
    aggregated once at the finest grain, and segments are rolled up from that small result.
    """
    evaluated = keep(
        audit.shipment_audit, "audit_status IN ('CLEAN', 'ANOMALY_DETECTED')"
    )
    counts = {
        "parcel_count": "count(*)",
        **{a.code: f"count_if({a.flag})" for a in ANOMALIES},
    }
    base_counts = materialize(summarize(evaluated, SEGMENT_COLUMNS, **counts))
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts]
    overall = base_counts.agg(*sums).first()

    grouping_sets = [
        cols for size in (1, 2, 3) for cols in combinations(SEGMENT_COLUMNS, size)
    ]
    segments = base_counts.groupingSets(grouping_sets, *SEGMENT_COLUMNS).agg(
        expr("bit_count(grouping_id()) AS free_columns"), *sums
    )
    null_count = " + ".join(
        f"CAST({column} IS NULL AS INT)" for column in SEGMENT_COLUMNS
    )
    label_parts = ", ".join(
        f"concat('{column}=', {column})" for column in SEGMENT_COLUMNS
    )
    stack_args = ", ".join(
        f"{literal(a.code)}, {a.code}, {overall[a.code]}L" for a in ANOMALIES
    )
    by_code = segments.filter(f"{null_count} = free_columns").selectExpr(
        f"stack({len(ANOMALIES)}, {stack_args}) AS (anomaly_code, flagged_count, flagged_overall)",
        f"concat_ws(' & ', {label_parts}) AS segment",
        "parcel_count",
    )
    observed = f"CAST(flagged_count AS DECIMAL(15, 0)) * {overall.parcel_count}BD"
    expected = (
        "CAST(flagged_overall AS DECIMAL(15, 0)) * CAST(parcel_count AS DECIMAL(15, 0))"
    )
    high_lift_segments = by_code.filter(
        f"parcel_count >= {min_parcels} AND flagged_count >= {max(min_flagged, 1)} "
        f"AND {observed} >= {literal(min_lift)} * {expected}"
    )
    return project(
        high_lift_segments,
        "anomaly_code",
        "segment",
        "parcel_count",
        "flagged_count",
        lift=f"DOUBLE({observed}) / DOUBLE({expected})",
    )
