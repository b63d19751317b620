"""Accounts payable reports for carrier invoice payments, accruals and disputes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.audit.fees import CHARGE_KEY
from parcelproof.audit.findings import parcel_claim_amount
from parcelproof.audit.relations import Audit
from parcelproof.functions import (
    case,
    derive,
    keep,
    literal,
    money,
    project,
    sum_money,
    summarize,
    zero_sum,
)
from parcelproof.operators.components import connected_components
from parcelproof.operators.joins import lookup_join
from parcelproof.operators.ranking import top_n_per_group
from parcelproof.sources.folders import materialize

# Maximum age in days (inclusive) for each aging band. Older parcels fall into OLDEST_BAND.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "91+"


def invoice_payment_review(audit: Audit) -> DataFrame:
    """Return the billed, unaudited and disputed amounts for each invoice.

    Every finding, including a duplicate charge, is attributed to the parcel's first invoice.
    """
    parcels = materialize(
        project(
            audit.shipment_audit,
            "tracking_id",
            invoice_number="primary_invoice_number",
            findings="anomaly_count",
            disputed=parcel_claim_amount(),
        )
    )
    lines = audit.invoice_lines.selectExpr(
        *CHARGE_KEY, "billed_total_usd", "true AS is_line"
    )
    joined = lookup_join(
        lines, project(parcels, "tracking_id", is_audited="true"), ["tracking_id"]
    )
    is_unaudited = "is_line AND is_audited IS NULL"
    return summarize(
        joined.unionByName(parcels.filter("findings > 0"), allowMissingColumns=True),
        ["invoice_number"],
        line_count="count_if(is_line)",
        billed_usd=sum_money("billed_total_usd"),
        unaudited_line_count=f"count_if({is_unaudited})",
        unaudited_usd=sum_money("billed_total_usd", where=is_unaudited),
        finding_count="coalesce(sum(findings), 0)",
        disputed_usd=sum_money("disputed"),
    )


def claim_settlements(audit: Audit) -> DataFrame:
    """Return the credited and outstanding amounts for each parcel with a monetary claim.

    A credit is a negative line after the first bill; resent credits are deduplicated. The duplicate
    billing finding nets credits against later charges, so it cannot distinguish a settled claim
    from no claim. This report reverses that netting and counts the credits as payments.
    """
    credit_lines = summarize(
        audit.invoice_lines.filter("billed_total_usd < 0"),
        ["tracking_id", "source_channel", "invoice_line_id"],
        once="-min(billed_total_usd)",
        as_sent=sum_money("-billed_total_usd"),
    )
    credits = summarize(
        credit_lines,
        ["tracking_id"],
        once=sum_money("once"),
        as_sent=sum_money("as_sent"),
    )
    flagged = keep(audit.shipment_audit, "anomaly_count > 0")
    first_bill_adjustment = "least(billed_total_usd, 0)"
    is_netted = "is_duplicate_billing_collision AND billed_total_usd IS NOT NULL"
    netted_credits = f"IF({is_netted}, as_sent + {first_bill_adjustment}, 0)"
    status_rules = (
        ("open_usd <= 0", "'SETTLED'"),
        ("credited_usd > 0", "'PARTLY_CREDITED'"),
    )
    return project(
        flagged.join(credits, "tracking_id", "left"),
        "tracking_id",
        "primary_invoice_number",
        credited_usd=zero_sum("once", first_bill_adjustment),
        overcharged_usd=zero_sum(parcel_claim_amount(), netted_credits),
        open_usd=money("overcharged_usd - credited_usd"),
        settlement=case(status_rules, otherwise="'OPEN'"),
    ).filter("overcharged_usd > 0")


def top_claims(audit: Audit, count: int = 20) -> DataFrame:
    """Return the largest claims per warehouse and reason code, with each group's total."""
    keys = ["origin_warehouse", "anomaly_code"]
    claim_columns = ["tracking_id", "primary_invoice_number", "recoverable_usd"]
    return top_n_per_group(
        audit.dispute_findings.filter("recoverable_usd > 0").selectExpr(
            *keys, *claim_columns
        ),
        keys,
        order="struct(-recoverable_usd, tracking_id)",
        count=count,
        name="claim_rank",
        group_recoverable_usd=sum_money("recoverable_usd"),
    ).selectExpr(*keys, "claim_rank", *claim_columns, "group_recoverable_usd")


def month_end_accruals(audit: Audit) -> DataFrame:
    """Return the contract cost of uninvoiced parcels at each shipping month end, by age band."""
    first_bills = summarize(
        audit.invoice_lines,
        ["tracking_id"],
        billed_by="last_day(DATE(min(invoice_received_at)))",
    )
    # Pre-aggregate: parcels with the same scan date and billing month accrue in the same months.
    cohorts = materialize(
        summarize(
            audit.priced_parcels.filter("scan_date IS NOT NULL").join(
                first_bills, "tracking_id", "left"
            ),
            ["carrier_code", "scan_date", "billed_by"],
            parcels="count(*)",
            unrated="count_if(NOT has_rate_card_match)",
            cost=sum_money(
                zero_sum("contract_base_rate_usd", "expected_fuel_surcharge_usd")
            ),
        )
    )
    month_ends = cohorts.selectExpr("STRING(last_day(scan_date))").distinct().collect()
    calendar = f"CAST(array({', '.join(literal(day) for (day,) in month_ends)}) AS ARRAY<DATE>)"
    uninvoiced = derive(cohorts, month_end_date=f"explode({calendar})").filter(
        "scan_date <= month_end_date AND (billed_by IS NULL OR month_end_date < billed_by)"
    )
    age_days = "datediff(month_end_date, scan_date)"
    bands = (
        (f"{age_days} <= {max_days}", literal(band))
        for band, max_days in AGE_BANDS.items()
    )
    return summarize(
        derive(uninvoiced, age_band=case(bands, otherwise=literal(OLDEST_BAND))),
        ["month_end_date", "carrier_code", "age_band"],
        parcel_count="sum(parcels)",
        unrated_count="sum(unrated)",
        accrued_usd=sum_money("cost"),
    )


def linked_invoice_groups(audit: Audit) -> DataFrame:
    """Group invoices into connected components linked by shared tracking ids."""
    lines = audit.invoice_lines.filter("invoice_number IS NOT NULL")
    charge_keys = lines.filter("tracking_id != ''").selectExpr(*CHARGE_KEY)
    # Linking a tracking id's invoices to one root gives the same components as linking all pairs.
    charges = charge_keys.distinct()
    roots = summarize(
        charges, ["tracking_id"], anchor="min(invoice_number)", invoices="count(*)"
    )
    shared_ids = roots.filter("invoices > 1")
    edges = lookup_join(
        charges, shared_ids, ["tracking_id"], "inner", probe=charge_keys
    )
    components = connected_components(project(edges, a="anchor", b="invoice_number"))

    invoices = summarize(
        lines, ["invoice_number"], billed_usd=sum_money("billed_total_usd")
    )
    members = materialize(
        project(
            invoices.join(
                components.toDF("invoice_number", "component"), "invoice_number", "left"
            ),
            *invoices.columns,
            component="coalesce(component, invoice_number)",
        )
    )
    groups = summarize(
        members,
        ["component"],
        group_id="min(invoice_number)",
        group_invoice_count="count(*)",
        group_billed_usd=sum_money("billed_usd"),
    )
    return lookup_join(members, groups, ["component"]).drop("component", "billed_usd")
