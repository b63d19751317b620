"""Data quality check definitions for each relation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from parcelproof.audit.anomalies import ANOMALIES, GATE_NAMES
from parcelproof.audit.cleaning import CHANNELS, EDI_CHANNEL, PORTAL_CHANNEL
from parcelproof.audit.fees import AUTHORIZATION_RULES
from parcelproof.audit.verdicts import PRIORITIES, STATUSES
from parcelproof.quality.accounting import ASSERTIONS
from parcelproof.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from parcelproof.sources import schemas

# Accepted values for warehouse scans.
SERVICE_LEVELS = ("GROUND", "SECOND_DAY_AIR", "NEXT_DAY_AIR")
ADDRESS_TYPES = ("COMMERCIAL", "RESIDENTIAL")


def build_checks(
    relation: str,
    keys: str = "",
    required: str = "",
    accepts: Mapping[str, Iterable] | None = None,
    parents: Mapping[str, str] | None = None,
) -> list[Check]:
    """Build a relation's checks. Each ``keys`` column must be non-null and unique on its own."""
    return [
        *(NotNull(relation, column) for column in f"{keys} {required}".split()),
        *(Unique(relation, column) for column in keys.split()),
        *(
            AcceptedValues(relation, column, tuple(v))
            for column, v in (accepts or {}).items()
        ),
        *(
            Relationship(relation, column, parent)
            for column, parent in (parents or {}).items()
        ),
    ]


SOURCE_CHECKS = (
    *build_checks(
        schemas.SCANS, keys="package_id tracking_id", required="actual_scale_weight"
    ),
    *build_checks(
        schemas.EDI_INVOICES,
        keys="edi_record_id",
        required="tracking_id carrier_invoice_id invoice_date",
    ),
    *build_checks(
        schemas.PORTAL_INVOICES,
        keys="portal_record_id",
        required="tracking_id invoice_number",
    ),
    *build_checks(
        schemas.FEES,
        keys="accessorial_charge_id",
        required="tracking_id invoice_number accessorial_code accessorial_amount",
    ),
)

CONTRACT_CHECKS = (
    *build_checks(
        "contract_terms", keys="carrier_code", required="dim_divisor effective_date"
    ),
    *build_checks(
        "service_levels",
        keys="service_level",
        required="guaranteed_transit_hours is_gsr_eligible",
    ),
    *build_checks("zone_matrix", required="origin_zip3 dest_zip3 zone"),
    *build_checks(
        "rate_card",
        required="weight_tier_min_lbs weight_tier_max_lbs contract_base_rate_usd",
    ),
    *build_checks("fuel_index", keys="week_start_date", required="fuel_surcharge_pct"),
    *build_checks(
        "accessorial_tariff",
        keys="accessorial_code",
        required="contract_amount_usd authorization_rule",
        accepts={"authorization_rule": AUTHORIZATION_RULES},
    ),
)

_REQUIRED_CHARGE_COLUMNS = (
    "tracking_id invoice_number billed_weight_lbs billed_base_rate_usd billed_total_usd"
)

STAGING_CHECKS = (
    *build_checks(
        "clean_scans",
        keys="package_id tracking_id",
        required="""
            carrier_code service_level actual_scale_weight_lbs package_volume_cuin origin_zip3
            dest_zip3 dest_address_type is_dest_address_cass_validated scan_timestamp
            dock_departure_timestamp
        """,
        accepts={"service_level": SERVICE_LEVELS, "dest_address_type": ADDRESS_TYPES},
    ),
    *build_checks(
        "clean_edi_invoices",
        keys="invoice_line_id",
        required=_REQUIRED_CHARGE_COLUMNS,
        accepts={"source_channel": [EDI_CHANNEL]},
    ),
    *build_checks(
        "clean_portal_invoices",
        keys="invoice_line_id",
        required=_REQUIRED_CHARGE_COLUMNS,
        accepts={"source_channel": [PORTAL_CHANNEL]},
    ),
    *build_checks(
        "invoice_lines",
        keys="invoice_line_id",
        required="tracking_id invoice_number source_channel billed_total_usd invoice_received_at",
        accepts={"source_channel": CHANNELS},
    ),
    *build_checks(
        "clean_fee_lines",
        keys="accessorial_charge_id",
        required="tracking_id accessorial_code accessorial_amount_usd",
        parents={
            "tracking_id": "clean_scans",
            "accessorial_code": "accessorial_tariff",
        },
    ),
)

INTERMEDIATE_CHECKS = (
    *build_checks(
        "rated_parcels",
        keys="tracking_id",
        required="""
            dim_divisor zone is_gsr_eligible dim_weight_lbs billable_weight_expected_lbs
            rating_weight_lbs billable_weight_basis guaranteed_delivery_timestamp
        """,
        accepts={"billable_weight_basis": ["DIMENSIONAL", "ACTUAL_SCALE"]},
    ),
    *build_checks(
        "priced_parcels",
        keys="tracking_id",
        required="""
            contract_base_rate_usd fuel_surcharge_pct expected_fuel_surcharge_usd
            has_rate_card_match
        """,
    ),
    *build_checks(
        "invoice_fees",
        required="""
            tracking_id invoice_number billed_accessorial_usd authorized_accessorial_usd
            unauthorized_accessorial_usd
        """,
    ),
    *build_checks(
        "shipment_billing",
        keys="tracking_id",
        required="""
            primary_invoice_number primary_source_channel billed_total_usd
            distinct_invoice_number_count distinct_source_channel_count billed_total_all_lines_usd
            duplicate_billed_amount_usd
        """,
        accepts={"primary_source_channel": CHANNELS},
    ),
)

RESULT_CHECKS = (
    *build_checks(
        "shipment_audit",
        keys="tracking_id package_id",
        required=f"""
            actual_scale_weight_lbs dim_weight_lbs billable_weight_expected_lbs dest_address_type
            contract_base_rate_usd guaranteed_delivery_timestamp expected_total_cost_usd
            duplicate_billed_amount_usd has_carrier_invoice
            {" ".join(anomaly.flag for anomaly in ANOMALIES)} is_fuel_surcharge_overcharge
            anomaly_count total_recoverable_usd audit_status dispute_priority
        """,
        accepts={
            "dest_address_type": ADDRESS_TYPES,
            "audit_status": STATUSES,
            "dispute_priority": PRIORITIES,
        },
    ),
    *build_checks(
        "dispute_findings",
        keys="anomaly_id",
        required="tracking_id gate_number anomaly_code recoverable_usd dispute_evidence",
        accepts={
            "gate_number": GATE_NAMES,
            "anomaly_code": [anomaly.code for anomaly in ANOMALIES],
        },
        parents={"tracking_id": "shipment_audit"},
    ),
)

SUITES = {
    "source": SOURCE_CHECKS,
    "contract": CONTRACT_CHECKS,
    "staging": STAGING_CHECKS,
    "intermediate": INTERMEDIATE_CHECKS,
    "results": RESULT_CHECKS,
    "accounting": ASSERTIONS,
}
ALL_CHECKS = tuple(check for suite in SUITES.values() for check in suite)


def find_check(relation: str, column: str, name: str) -> Check:
    """Look up the check that corresponds to a quality report row."""
    for check in ALL_CHECKS:
        if (check.relation, check.column, check.name) == (relation, column, name):
            return check
    raise KeyError(f"there is no check {name} on {relation}.{column}")
