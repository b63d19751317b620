"""Queries over the input tables that return data quality results and failing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelproof.audit import findings
from parcelproof.audit.relations import Audit
from parcelproof.audit.verdicts import RECOVERY_COMPONENTS
from parcelproof.functions import keep
from parcelproof.quality import accounting, catalog, records
from parcelproof.quality.checks import Check, run_checks
from parcelproof.quality.report import QualityReport
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources.folders import materialize
from parcelproof.sources.inputs import Source
from parcelproof.sources.schemas import RAW_TABLES


def source_checks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the uniqueness and not-null checks on the four raw tables."""
    return run_checks(catalog.SOURCE_CHECKS, Audit.of(spark, source, settings).relation)


def contract_checks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the checks on the six contract tables."""
    return run_checks(
        catalog.CONTRACT_CHECKS, Audit.of(spark, source, settings).relation
    )


def staging_checks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the checks on the five staging relations."""
    return run_checks(
        catalog.STAGING_CHECKS, Audit.of(spark, source, settings).relation
    )


def intermediate_checks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the checks on rated parcels, priced parcels, invoice fees and shipment billing."""
    audit = Audit.of(spark, source, settings)
    return run_checks(catalog.INTERMEDIATE_CHECKS, audit.relation)


def result_checks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the checks on the shipment audit and the findings."""
    audit = Audit.of(spark, source, settings).computed_once()
    return run_checks(catalog.RESULT_CHECKS, audit.relation)


def quality_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    records_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all data quality and accounting checks and return their failure counts.

    Failed checks are logged. With ``strict``, failures raise ``ChecksFailed`` after all checks have
    run. If ``records_folder`` is set, each check's failing records are written there.
    """
    report = QualityReport(Audit.of(spark, source, settings))
    report.log_failures()
    if records_folder:
        report.store_offending_records(records_folder)
    if strict:
        report.raise_if_failed()
    return report.rows


def missing_value_records(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw records that are missing a required value, so they can be fixed upstream."""
    audit = Audit.of(spark, source, settings)
    return records.find_missing_values(catalog.SOURCE_CHECKS, audit.relation)


def repeated_keys(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return duplicate key values, both before and after cleaning."""
    checks = _checks_on(*RAW_TABLES, "clean_scans", "invoice_lines", "clean_fee_lines")
    return records.find_duplicate_keys(
        checks, Audit.of(spark, source, settings).relation
    )


def unaccepted_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return invalid service levels, address types and fee rules with their row counts."""
    checks = _checks_on("clean_scans", "accessorial_tariff")
    return records.find_unaccepted_values(
        checks, Audit.of(spark, source, settings).relation
    )


def orphan_fee_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fee lines with no matching scan or no matching tariff entry."""
    checks_by_parent = {
        "SCAN": catalog.find_check("clean_fee_lines", "tracking_id", "relationships"),
        "TARIFF": catalog.find_check(
            "clean_fee_lines", "accessorial_code", "relationships"
        ),
    }
    return records.find_orphan_records(
        checks_by_parent,
        Audit.of(spark, source, settings).relation,
        "accessorial_charge_id",
        "tracking_id",
        "invoice_number",
        "accessorial_code",
        "accessorial_amount_usd",
    )


def check_invoice_footing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return invoice lines whose total is not base + fuel + fees, suggesting a parsing error."""
    audit = Audit.of(spark, source, settings)
    reconciliation_df = accounting.reconcile_invoice_lines(
        audit.invoice_lines, audit.clean_fee_lines
    )
    return reconciliation_df.filter(accounting.INVOICE_RECONCILIATION.violated).select(
        "invoice_line_id",
        "tracking_id",
        "invoice_number",
        "source_channel",
        "billed_base_rate_usd",
        "billed_fuel_surcharge_usd",
        "accessorial_usd",
        "billed_total_usd",
        "unexplained_usd",
    )


def check_clean_variance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``CLEAN`` parcels whose billed total differs from the expected contract cost."""
    audit_df = Audit.of(spark, source, settings).shipment_audit
    return keep(audit_df, accounting.CLEAN_VARIANCE.violated).select(
        "tracking_id",
        "audit_status",
        "expected_total_cost_usd",
        "billed_total_all_lines_usd",
        "total_variance_usd",
    )


def check_recovery_conserved(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the shipment-level recoverable total with the total claimed in the findings."""
    audit_df = Audit.of(spark, source, settings).shipment_audit
    amounts_df = materialize(
        audit_df.select("total_recoverable_usd", *findings.CLAIM_INPUTS)
    )
    return accounting.recovery_totals(amounts_df, findings.claims(amounts_df))


def check_nonnegative_recovery(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parcels where a negative recovery component offsets proven overcharges."""
    audit_df = Audit.of(spark, source, settings).shipment_audit
    negative_df = keep(audit_df, accounting.NONNEGATIVE_RECOVERY.violated)
    return negative_df.select(
        "tracking_id", *RECOVERY_COMPONENTS, "total_recoverable_usd"
    )


def _checks_on(*relations: str) -> list[Check]:
    return [check for check in catalog.ALL_CHECKS if check.relation in relations]
