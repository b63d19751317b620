"""Derive each parcel's recoverable amount, status and priority from its audit check results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from parcelproof.audit import gates
from parcelproof.audit.anomalies import ANOMALIES
from parcelproof.functions import case, derive, join_list, literal, money, zero_sum
from parcelproof.settings import DEFAULTS, Settings

RECOVERY_COMPONENTS = (
    "gsr_refund_usd",
    "base_rate_recovery_usd",
    "fuel_recovery_usd",
    "accessorial_recovery_usd",
    "duplicate_recovery_usd",
)

# Status and priority conditions are evaluated in order, and the first match is used.
STATUSES = {
    "AWAITING_INVOICE": "NOT has_carrier_invoice",
    "UNRATEABLE_NO_TARIFF_MATCH": "NOT has_rate_card_match",
    "ANOMALY_DETECTED": "anomaly_count > 0",
    "CLEAN": "true",
}
PRIORITIES = {
    "NONE": "audit_status = 'CLEAN'",
    "REVIEW": "audit_status != 'ANOMALY_DETECTED'",
    "P1_FILE_IMMEDIATELY": "total_recoverable_usd >= 25.00",
    "P2_FILE_WEEKLY_BATCH": "total_recoverable_usd >= 10.00",
    "P3_AGGREGATE_FOR_QBR": "total_recoverable_usd > 0",
    "P4_NO_COST_VARIANCE": "true",
}


def audit_parcels(billed_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply all audit checks, recovery attribution and triage to priced parcels with charges."""
    # Spark codegen splits at the fee check. This order keeps both parts small enough to compile.
    return (
        billed_df.transform(gates.weight, settings)
        .transform(gates.base_rate, settings)
        .transform(gates.fuel, settings)
        .transform(gates.duplicate)
        .transform(gates.late_delivery, settings)
        .transform(gates.mismatches)
        .transform(gates.unauthorized_fees)
        .transform(attribute_recovery)
        .transform(triage)
    )


def attribute_recovery(gated: DataFrame) -> DataFrame:
    """Split the recoverable amount into five non-overlapping components.

    A late-delivery refund covers the full base rate and fuel surcharge, so no further recovery is
    claimed on either. Otherwise, any overcharge is recoverable, even within tolerance, and
    undercharges do not offset it.
    """

    def overcharge_expr(variance_col: str) -> str:
        return money(
            f"IF({variance_col} > 0 AND NOT is_sla_delivery_failure, {variance_col}, 0)"
        )

    transport_cost = zero_sum("billed_base_rate_usd", "billed_fuel_surcharge_usd")
    return derive(
        gated,
        gsr_refund_usd=money(f"IF(is_sla_delivery_failure, {transport_cost}, 0)"),
        base_rate_recovery_usd=overcharge_expr("base_rate_variance_usd"),
        fuel_recovery_usd=overcharge_expr("fuel_surcharge_variance_usd"),
        accessorial_recovery_usd="unauthorized_accessorial_usd",
        duplicate_recovery_usd="duplicate_billed_amount_usd",
        total_recoverable_usd=money(" + ".join(RECOVERY_COMPONENTS)),
        expected_total_cost_usd=zero_sum(
            "contract_base_rate_usd",
            "expected_fuel_surcharge_usd",
            "authorized_accessorial_usd",
        ),
        total_variance_usd=zero_sum(
            "billed_total_all_lines_usd", "-expected_total_cost_usd"
        ),
    )


def triage(recovered: DataFrame) -> DataFrame:
    """Add each parcel's anomaly codes, anomaly count, audit status and dispute priority."""
    code_exprs = (
        f"IF({anomaly.flag}, {literal(anomaly.code)}, NULL)" for anomaly in ANOMALIES
    )
    return derive(
        recovered,
        anomaly_codes=join_list(code_exprs),
        anomaly_count=" + ".join(
            f"CAST({anomaly.flag} AS INT)" for anomaly in ANOMALIES
        ),
        audit_status=_first_matching_label(STATUSES),
        dispute_priority=_first_matching_label(PRIORITIES),
    )


def _first_matching_label(conditions_by_label: Mapping[str, str]) -> str:
    return case(
        (condition, literal(label)) for label, condition in conditions_by_label.items()
    )
