"""Cost leakage reports: amounts that the five audit gates miss, or detect but do not claim."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.audit.fees import CHARGE_KEY
from parcelproof.audit.findings import parcel_claim_amount
from parcelproof.audit.relations import Audit
from parcelproof.functions import derive, keep, money, project, sum_money, summarize
from parcelproof.operators.joins import lookup_join
from parcelproof.operators.similarity import one_edit_pairs
from parcelproof.sources.folders import materialize


def unclaimed_recovery(audit: Audit) -> DataFrame:
    """Return parcels with recoverable amounts that no finding claims, broken down by gate.

    An overcharge within tolerance, a fuel-only overcharge and a duplicate line within one invoice
    all count as recoverable without raising a reason code.
    """

    def unclaimed(recovery_expr: str, gate: int) -> str:
        return money(f"{recovery_expr} - {parcel_claim_amount(gate)}")

    amount_exprs = {
        "unclaimed_rate_and_fuel_usd": unclaimed(
            "base_rate_recovery_usd + fuel_recovery_usd", 2
        ),
        "unclaimed_fee_usd": unclaimed("accessorial_recovery_usd", 3),
        "unclaimed_duplicate_usd": unclaimed("duplicate_recovery_usd", 4),
    }
    unclaimed_amounts = project(
        audit.shipment_audit,
        "tracking_id",
        "audit_status",
        **amount_exprs,
        unclaimed_usd=money(" + ".join(amount_exprs)),
    )
    return keep(
        unclaimed_amounts, " OR ".join(f"{column} != 0" for column in amount_exprs)
    )


def unscanned_billing(audit: Audit) -> DataFrame:
    """Return billed totals for each tracking id that has no warehouse scan."""
    billed = summarize(
        audit.invoice_lines,
        ["tracking_id"],
        line_count="count(*)",
        invoice_count="count(DISTINCT invoice_number)",
        billed_usd=sum_money("billed_total_usd"),
        first_invoice_date="min(invoice_date)",
        last_invoice_date="max(invoice_date)",
    )
    return billed.join(audit.scanned_ids, "tracking_id", "left_anti")


def unattached_fees(audit: Audit) -> DataFrame:
    """Return fees with no charge line for the same invoice and tracking id."""
    charges = audit.invoice_lines.selectExpr(*CHARGE_KEY).distinct()
    billed_ids = derive(charges.selectExpr("tracking_id").distinct(), is_billed="true")
    unmatched_fees = materialize(
        audit.fee_totals.join(charges, list(CHARGE_KEY), "left_anti")
    )
    audited_fees = audit.using(fee_totals=unmatched_fees).invoice_fees
    joined = lookup_join(
        audited_fees, billed_ids, ["tracking_id"], probe=unmatched_fees
    )
    return project(
        joined,
        *CHARGE_KEY,
        "accessorial_line_count",
        "billed_accessorial_usd",
        "unauthorized_accessorial_usd",
        "unauthorized_accessorial_codes",
        has_other_lines="is_billed IS TRUE",
    )


def overpriced_fees(audit: Audit) -> DataFrame:
    """Return authorized fee lines billed above their tariff amount, which the fee gate misses."""
    return project(
        audit.fee_rulings.filter(
            "is_authorized AND accessorial_amount_usd > contract_amount_usd"
        ),
        "accessorial_charge_id",
        *CHARGE_KEY,
        "accessorial_code",
        "accessorial_amount_usd",
        "contract_amount_usd",
        excess_usd=money("accessorial_amount_usd - contract_amount_usd"),
    )


def misread_tracking_matches(audit: Audit) -> DataFrame:
    """Match each portal line with an unknown tracking id to all parcels at edit distance 1."""
    lines = audit.clean_portal_invoices.filter("tracking_id != ''")
    billed_ids = lines.selectExpr("tracking_id").distinct()
    unknown_ids = billed_ids.join(audit.scanned_ids, "tracking_id", "left_anti")
    known_ids = audit.parcels.filter("tracking_id != ''").selectExpr("tracking_id")
    candidates = derive(
        one_edit_pairs(unknown_ids.toDF("billed_tracking_id"), known_ids),
        candidate_count="count(*) OVER (PARTITION BY billed_tracking_id)",
    )
    lines = project(
        lines, "invoice_line_id", "billed_total_usd", billed_tracking_id="tracking_id"
    )
    return lookup_join(lines, candidates, ["billed_tracking_id"], "inner").selectExpr(
        "invoice_line_id",
        "tracking_id",
        "billed_tracking_id",
        "candidate_count",
        "billed_total_usd",
    )
