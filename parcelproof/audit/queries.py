"""Queries that expose each audit stage as a DataFrame built from the input tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from parcelproof.audit import billing, gates
from parcelproof.audit.relations import Audit
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources.inputs import Source

# What-if scenario: looser weight, rate and SLA tolerances, a stricter fuel tolerance, and the
# regional carrier as the default for rows without a carrier code.
WHAT_IF_SETTINGS = Settings(
    weight_variance_tolerance_lbs=Decimal("2.00"),
    base_rate_variance_tolerance_usd=Decimal("0.50"),
    fuel_variance_tolerance_usd=Decimal("0.10"),
    sla_grace_minutes=Decimal("30"),
    audit_carrier_code="ZVX",
)

_ITEMIZED_FEE_COLUMNS = (
    "is_unauthorized_residential_fee",
    "unauthorized_residential_fee_usd",
    "is_unauthorized_address_correction_fee",
    "unauthorized_address_correction_fee_usd",
)


def clean_scans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return normalized warehouse scans with volume, ZIP prefixes and scan date."""
    return Audit.of(spark, source, settings).clean_scans


def clean_edi_invoices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the EDI invoice feed as normalized charge lines."""
    return Audit.of(spark, source, settings).clean_edi_invoices


def clean_portal_invoices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return machine-extracted portal invoices as normalized charge lines."""
    return Audit.of(spark, source, settings).clean_portal_invoices


def invoice_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the union of EDI and portal charge lines, including duplicates."""
    return Audit.of(spark, source, settings).invoice_lines


def clean_fee_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return normalized accessorial fee lines."""
    return Audit.of(spark, source, settings).clean_fee_lines


def rated_parcels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parcel's contract, zone, billable weight and delivery commitment."""
    return Audit.of(spark, source, settings).rated_parcels


def priced_parcels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parcel's contract base rate and expected fuel surcharge."""
    return Audit.of(spark, source, settings).priced_parcels


def fee_rulings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each fee line is authorized, based on its tariff rule and parcel address."""
    return Audit.of(spark, source, settings).fee_rulings.select(
        "accessorial_charge_id",
        "tracking_id",
        "invoice_number",
        "source_channel",
        "accessorial_code",
        "accessorial_amount_usd",
        "contract_amount_usd",
        "authorization_rule",
        "is_authorized",
    )


def invoice_fees(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return authorized and unauthorized fee totals per tracking ID and invoice."""
    return Audit.of(spark, source, settings).invoice_fees


def billing_sequence(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number each tracking ID's charge lines in billing order and join their invoice fees."""
    audit = Audit.of(spark, source, settings)
    lines = audit.invoice_lines.drop(
        *billing.BILLED_COLUMNS, "dest_zip", "delivery_timestamp"
    )
    return billing.build_billing_sequence(lines, audit.addressed_fee_totals).select(
        "tracking_id",
        "billing_sequence",
        "invoice_line_id",
        "invoice_number",
        "source_channel",
        "invoice_date",
        "invoice_received_at",
        "billed_total_usd",
        "billed_accessorial_usd",
        "authorized_accessorial_usd",
        "unauthorized_accessorial_usd",
        *_ITEMIZED_FEE_COLUMNS,
        "unauthorized_accessorial_codes",
    )


def shipment_billing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each billed tracking ID's primary line and totals across invoices and channels."""
    return Audit.of(spark, source, settings).shipment_billing


def gate_weight(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gate 1: flag parcels billed above their billable weight."""
    audit = Audit.of(spark, source, settings)
    return audit.weight_checked.select(
        "tracking_id",
        "billable_weight_expected_lbs",
        "billed_weight_lbs",
        "weight_variance_lbs",
        "is_weight_inflation",
    )


def gate_rate_and_fuel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gate 2: flag base rates and fuel surcharges billed above the contract amount."""
    audit = Audit.of(spark, source, settings)
    priced_df = audit.contract.price(audit.parcels)
    billed_df = audit.with_primary_charge(
        priced_df, "billed_base_rate_usd", "billed_fuel_surcharge_usd"
    )
    return gates.fuel(gates.base_rate(billed_df, settings), settings).select(
        "tracking_id",
        "contract_base_rate_usd",
        "billed_base_rate_usd",
        "base_rate_variance_usd",
        "is_base_rate_overcharge",
        "expected_fuel_surcharge_usd",
        "billed_fuel_surcharge_usd",
        "fuel_surcharge_variance_usd",
        "is_fuel_surcharge_overcharge",
    )


def gate_fees(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gate 3: flag unauthorized fees on each parcel's first invoice."""
    audit = Audit.of(spark, source, settings)
    return gates.unauthorized_fees(
        audit.with_all_charges(audit.parcels, claimed=())
    ).select(
        "tracking_id",
        *_ITEMIZED_FEE_COLUMNS,
        "is_unauthorized_other_accessorial",
        "unauthorized_other_accessorial_usd",
    )


def gate_duplicate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gate 4: flag parcels billed on multiple invoices or through both channels."""
    audit = Audit.of(spark, source, settings)
    charges = billing.aggregate_charges_across_invoices(audit.invoice_lines, claimed=())
    return gates.duplicate(gates.join_charges(audit.parcels, charges)).select(
        "tracking_id",
        "billed_line_count",
        "distinct_invoice_number_count",
        "distinct_source_channel_count",
        "is_duplicate_billing_collision",
        "duplicate_billed_amount_usd",
    )


def gate_late_delivery(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gate 5: flag parcels that missed a refund-eligible delivery commitment."""
    return Audit.of(spark, source, settings).delivery_checked.select(
        "tracking_id",
        "is_gsr_eligible",
        "guaranteed_delivery_timestamp",
        "actual_delivery_timestamp",
        "delivery_variance_hours",
        "is_sla_delivery_failure",
    )


def billing_mismatches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag parcels billed for the wrong service level or zone."""
    audit = Audit.of(spark, source, settings)
    zoned_df = audit.contract.add_zone(audit.parcels)
    billed_df = audit.with_primary_charge(
        zoned_df, "service_level_billed", "zone_billed"
    )
    return gates.mismatches(billed_df).select(
        "tracking_id",
        "service_level",
        "service_level_billed",
        "is_service_level_mismatch",
        "zone",
        "zone_billed",
        "is_zone_mismatch",
    )


def recovery_attribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parcel's five recovery components, their total, expected cost and variance."""
    return shipment_audit(spark, source, settings).select(
        "tracking_id",
        "gsr_refund_usd",
        "base_rate_recovery_usd",
        "fuel_recovery_usd",
        "accessorial_recovery_usd",
        "duplicate_recovery_usd",
        "total_recoverable_usd",
        "expected_total_cost_usd",
        "total_variance_usd",
    )


def audit_triage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parcel's anomaly codes, audit status and dispute priority."""
    return shipment_audit(spark, source, settings).select(
        "tracking_id",
        "has_carrier_invoice",
        "anomaly_codes",
        "anomaly_count",
        "audit_status",
        "dispute_priority",
    )


def shipment_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full audit: measurements, contract terms, charges and outcome per parcel."""
    return Audit.of(spark, source, settings).shipment_audit


def audit_with_overrides(
    spark: SparkSession, source: Source, settings: Settings = WHAT_IF_SETTINGS
) -> DataFrame:
    """Return each parcel's flags and outcome with overridden tolerances and default carrier."""
    return shipment_audit(spark, source, settings).select(
        "tracking_id",
        "carrier_code",
        "contract_base_rate_usd",
        "is_weight_inflation",
        "is_base_rate_overcharge",
        "is_fuel_surcharge_overcharge",
        "is_sla_delivery_failure",
        "anomaly_codes",
        "total_recoverable_usd",
        "audit_status",
        "dispute_priority",
    )


def dispute_evidence(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each finding's evidence text for the carrier, or null if a value is missing."""
    return Audit.of(spark, source, settings).dispute_findings.selectExpr(
        "tracking_id",
        "anomaly_code",
        "dispute_evidence IS NOT NULL AS has_evidence",
        "dispute_evidence",
    )
