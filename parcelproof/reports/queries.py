"""Entry points that run each report on the input tables with its default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelproof.audit.relations import Audit
from parcelproof.reports import (
    calibration,
    causes,
    estimates,
    leakage,
    payables,
    scorecards,
    tariff,
)
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources.inputs import Source


def unclaimed_recovery(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parcels with recoverable amounts that no finding claims."""
    return leakage.unclaimed_recovery(Audit.of(spark, source, settings))


def unscanned_billing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return billed totals for tracking ids that have no warehouse scan."""
    return leakage.unscanned_billing(Audit.of(spark, source, settings))


def unattached_fees(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fees billed without a matching charge line."""
    return leakage.unattached_fees(Audit.of(spark, source, settings))


def overpriced_fees(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return authorized fees billed above their tariff amount."""
    return leakage.overpriced_fees(Audit.of(spark, source, settings))


def misread_tracking_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return candidate parcel matches for portal lines with a misread tracking id."""
    return leakage.misread_tracking_matches(Audit.of(spark, source, settings))


def retail_divisor_abuse(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parcels billed using the retail divisor instead of the contract divisor."""
    return causes.retail_divisor_abuse(Audit.of(spark, source, settings))


def early_rate_increase(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return overcharges explained by a rate card applied before its effective date."""
    return causes.early_rate_increase(Audit.of(spark, source, settings))


def overcharge_breakdown(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each base-rate overcharge into weight, zone, service and price effects."""
    return causes.overcharge_breakdown(Audit.of(spark, source, settings))


def fuel_week_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parcels whose fuel surcharge used the invoice week's higher index."""
    return causes.fuel_week_drift(Audit.of(spark, source, settings))


def restated_deliveries(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parcels whose invoice lines have conflicting delivery times."""
    return causes.restated_deliveries(Audit.of(spark, source, settings))


def anomaly_drivers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the business segments in which each anomaly is overrepresented."""
    return causes.anomaly_drivers(Audit.of(spark, source, settings))


def ambiguous_contract_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parcels that match multiple overlapping contract rows."""
    return tariff.ambiguous_contract_matches(Audit.of(spark, source, settings))


def tariff_coverage_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize parcels and billed amounts that the contract cannot fully price, by cause."""
    return tariff.tariff_coverage_gaps(Audit.of(spark, source, settings))


def missing_lanes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lanes missing from the zone matrix, with the most frequently billed zone."""
    return tariff.missing_lanes(Audit.of(spark, source, settings))


def renewal_repricing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reprice shipped parcels under the renewed contract."""
    return tariff.renewal_repricing(Audit.of(spark, source, settings))


def legacy_cost_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the warehouse system's cost estimate with the contract price."""
    return tariff.legacy_cost_comparison(Audit.of(spark, source, settings))


def invoice_payment_review(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the billed, unaudited and disputed amounts for each invoice."""
    return payables.invoice_payment_review(Audit.of(spark, source, settings))


def claim_settlements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the credited and outstanding amounts for each overcharge."""
    return payables.claim_settlements(Audit.of(spark, source, settings))


def top_claims(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 largest claims per warehouse and reason code."""
    return payables.top_claims(Audit.of(spark, source, settings))


def month_end_accruals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the month-end freight liability for parcels shipped but not yet invoiced."""
    return payables.month_end_accruals(Audit.of(spark, source, settings))


def linked_invoice_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group invoices linked by rebilled or credited parcels so they can be disputed together."""
    return payables.linked_invoice_groups(Audit.of(spark, source, settings))


def quarterly_review(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up spend, anomalies and recovery by quarter, carrier and warehouse, with subtotals."""
    return scorecards.quarterly_review(Audit.of(spark, source, settings))


def on_time_performance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return on-time delivery metrics by carrier, service, zone and month."""
    return scorecards.on_time_performance(Audit.of(spark, source, settings))


def scale_calibration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize weight inflation by warehouse and week."""
    return scorecards.scale_calibration(Audit.of(spark, source, settings))


def extraction_quality(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return invoice extraction quality metrics by document type and month."""
    return scorecards.extraction_quality(Audit.of(spark, source, settings))


def tolerance_sweep(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the parcels each gate would flag at alternative tolerances."""
    return calibration.tolerance_sweep(Audit.of(spark, source, settings))


def review_sample(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic, stratified sample of audited parcels for manual review."""
    return calibration.review_sample(Audit.of(spark, source, settings))


def trimmed_charge_baselines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer typical base rates from billed charges, excluding outliers."""
    return calibration.trimmed_charge_baselines(Audit.of(spark, source, settings))


def approx_recovery_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate claim amount percentiles per reason code."""
    return estimates.approx_recovery_quantiles(Audit.of(spark, source, settings))


def approx_billed_parcels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly and cumulative billed parcel counts per channel."""
    return estimates.approx_billed_parcels(Audit.of(spark, source, settings))


def approx_heavy_billing_keys(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find heavy-hitter tracking ids, invoices and destinations by estimated charge line count."""
    return estimates.approx_heavy_billing_keys(Audit.of(spark, source, settings))
