"""Five accounting assertions that reconcile the invoices and the audit results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.audit.fees import CHARGE_KEY
from parcelproof.audit.verdicts import RECOVERY_COMPONENTS
from parcelproof.functions import (
    derive,
    keep,
    money,
    split_list,
    sum_money,
    summarize,
    zero_sum,
)
from parcelproof.operators.joins import lookup_join
from parcelproof.quality.checks import Assertion

# Amounts that differ by no more than this are treated as equal.
ROUNDING_TOLERANCE_USD = "0.01"

CODE_COUNT_EXPR = f"size({split_list('anomaly_codes')})"

INVOICE_RECONCILIATION = Assertion(
    "invoice_lines",
    "*",
    title="check_invoice_footing",
    source="footed_lines",
    violated=f"abs(unexplained_usd) > {ROUNDING_TOLERANCE_USD}",
)
CLEAN_VARIANCE = Assertion(
    "shipment_audit",
    "*",
    title="check_clean_variance",
    source="shipment_audit",
    violated=f"abs(total_variance_usd) > {ROUNDING_TOLERANCE_USD} AND audit_status = 'CLEAN'",
)
CODE_COUNT = Assertion(
    "shipment_audit",
    "*",
    title="check_code_count",
    source="shipment_audit",
    violated=f"anomaly_count != {CODE_COUNT_EXPR}",
)
NONNEGATIVE_RECOVERY = Assertion(
    "shipment_audit",
    "*",
    title="check_nonnegative_recovery",
    source="shipment_audit",
    violated=f"least({', '.join(RECOVERY_COMPONENTS)}, total_recoverable_usd) < 0",
)
RECOVERY_CONSERVED = Assertion(
    "dispute_findings",
    "*",
    title="check_recovery_conserved",
    source="recovery_totals",
    violated="NOT is_conserved",
)

ASSERTIONS = (
    INVOICE_RECONCILIATION,
    CLEAN_VARIANCE,
    CODE_COUNT,
    NONNEGATIVE_RECOVERY,
    RECOVERY_CONSERVED,
)


def reconcile_invoice_lines(
    invoice_lines_df: DataFrame, fee_lines_df: DataFrame
) -> DataFrame:
    """Add the total fees and the unreconciled billed amount to each invoice line."""
    fee_totals_df = summarize(
        fee_lines_df, CHARGE_KEY, fee_sum=sum_money("accessorial_amount_usd")
    )
    itemized_total_expr = (
        "billed_base_rate_usd + billed_fuel_surcharge_usd + accessorial_usd"
    )
    return derive(
        lookup_join(invoice_lines_df, fee_totals_df, CHARGE_KEY),
        accessorial_usd=zero_sum("fee_sum"),
        unexplained_usd=money(f"billed_total_usd - ({itemized_total_expr})"),
    ).drop("fee_sum")


def find_code_count_mismatches(audit_df: DataFrame) -> DataFrame:
    """Return audit rows where ``anomaly_count`` differs from the number of reason codes."""
    return keep(audit_df, CODE_COUNT.violated).selectExpr(
        "tracking_id",
        "anomaly_codes",
        "anomaly_count",
        f"{CODE_COUNT_EXPR} AS codes_in_string",
    )


def recovery_totals(audit_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Return one row reconciling the shipment-level and finding-level recoverable totals."""
    amounts_df = audit_df.selectExpr("total_recoverable_usd").unionByName(
        findings_df.selectExpr("recoverable_usd"), allowMissingColumns=True
    )
    totals_df = summarize(
        amounts_df,
        [],
        shipment_level_recoverable_usd=sum_money("total_recoverable_usd"),
        anomaly_level_recoverable_usd=sum_money("recoverable_usd"),
    )
    return derive(
        totals_df,
        unattributed_usd=money(
            "shipment_level_recoverable_usd - anomaly_level_recoverable_usd"
        ),
        is_conserved=f"abs(unattributed_usd) <= {ROUNDING_TOLERANCE_USD}",
    )
