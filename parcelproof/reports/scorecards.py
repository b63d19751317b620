"""Periodic scorecards for carrier performance, scale accuracy and invoice extraction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelproof.audit import cleaning, gates
from parcelproof.audit.relations import Audit
from parcelproof.functions import derive, month_start, sum_money, summarize, week_start
from parcelproof.operators.joins import lookup_join
from parcelproof.operators.statistics import exact_percentiles
from parcelproof.quality.accounting import (
    INVOICE_RECONCILIATION,
    reconcile_invoice_lines,
)
from parcelproof.sources.schemas import PORTAL_INVOICES


def quarterly_review(audit: Audit) -> DataFrame:
    """Roll up spend, anomalies and recovery by quarter, carrier and warehouse, with subtotals.

    ``depth`` is the number of dimensions that a row is grouped by; 0 is the grand total.
    """
    keys = ["scan_quarter", "carrier_code", "origin_warehouse"]
    counts = {
        "parcel_count": "count(*)",
        "anomalous_count": "count_if(audit_status = 'ANOMALY_DETECTED')",
    }
    amounts = {
        "billed_usd": sum_money("billed_total_all_lines_usd"),
        "expected_usd": sum_money("expected_total_cost_usd"),
        "recoverable_usd": sum_money("total_recoverable_usd"),
        "small_claims_usd": sum_money(
            "total_recoverable_usd", where="dispute_priority = 'P3_AGGREGATE_FOR_QBR'"
        ),
    }
    # Pre-aggregate by invoice because rollup replicates its input once per level. The extra
    # all-null row affects no measure, but ensures a grand total row for an empty audit.
    parcels = derive(audit.shipment_audit, scan_quarter="trunc(scan_date, 'quarter')")
    invoices = summarize(
        parcels, [*keys, "primary_invoice_number"], **counts, **amounts
    )
    padded = invoices.unionByName(
        parcels.sparkSession.range(1).select(), allowMissingColumns=True
    )
    measures = [
        f"{len(keys)} - bit_count(grouping_id()) AS depth",
        "count(DISTINCT primary_invoice_number) AS invoice_count",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts),
        *(f"{sum_money(name)} AS {name}" for name in amounts),
    ]
    totals = padded.rollup(*keys).agg(*map(expr, measures))
    filtered_totals = totals.filter("parcel_count > 0 OR depth = 0")
    return filtered_totals.selectExpr(
        "depth", *keys, *counts, "invoice_count", *amounts
    )


def on_time_performance(audit: Audit) -> DataFrame:
    """Return on-time delivery metrics by carrier, service, zone and departure month."""
    keys = ["carrier_code", "service_level", "zone", "departure_month"]
    delivered = derive(
        audit.contract.add_zone(audit.delivery_checked),
        departure_month=month_start("dock_departure_timestamp"),
    ).filter("delivery_variance_hours IS NOT NULL")
    counts = {
        "delivered_count": "count(*)",
        "late_count": f"count_if({gates.is_late(audit.settings.sla_grace_minutes)})",
        "refundable_count": "count_if(is_sla_delivery_failure)",
    }
    percentiles = {"median_variance_hours": 50, "p95_variance_hours": 95}
    metrics = exact_percentiles(
        delivered, keys, "delivery_variance_hours", percentiles, **counts
    )
    on_time_share = "1 - late_count / delivered_count AS on_time_share"
    return metrics.selectExpr(*keys, *counts, on_time_share, *percentiles)


def scale_calibration(audit: Audit, trailing_weeks: int = 4) -> DataFrame:
    """Summarize weight inflation by warehouse and week, regardless of cost impact."""
    weighed = audit.weight_checked.dropna(subset=["weight_variance_lbs", "scan_date"])
    weekly = summarize(
        derive(weighed, week_start_date=week_start("scan_date")),
        ["origin_warehouse", "week_start_date"],
        parcel_count="count(*)",
        inflated_count="count_if(is_weight_inflation)",
        inflated_lbs="CAST(sum(IF(is_weight_inflation, weight_variance_lbs, 0)) AS DECIMAL(18, 2))",
        mean_variance_lbs="DOUBLE(sum(weight_variance_lbs)) / count(*)",
    )
    window = (
        "OVER (PARTITION BY origin_warehouse ORDER BY unix_date(week_start_date) "
        f"RANGE {7 * (trailing_weeks - 1)} PRECEDING)"
    )
    return derive(
        weekly,
        trailing_inflated_share=f"sum(inflated_count) {window} / sum(parcel_count) {window}",
    )


def extraction_quality(audit: Audit) -> DataFrame:
    """Summarize likely extraction errors in portal lines by document type and extraction month."""
    lines = cleaning.clean_portal_invoices(
        audit.inputs[PORTAL_INVOICES],
        audit.settings,
        document_kind="substring_index(extraction_source, ':', 1)",
        extraction_month=month_start("extraction_timestamp"),
    )
    reconciled = reconcile_invoice_lines(lines, audit.clean_fee_lines)
    scanned_ids = derive(audit.scanned_ids, is_scanned="true")
    return summarize(
        lookup_join(reconciled, scanned_ids, ["tracking_id"], probe=lines),
        ["document_kind", "extraction_month"],
        line_count="count(*)",
        missing_amount_count="count_if(unexplained_usd IS NULL)",
        footing_failure_count=f"count_if({INVOICE_RECONCILIATION.violated})",
        unexplained_abs_usd=sum_money(
            "abs(unexplained_usd)", where=INVOICE_RECONCILIATION.violated
        ),
        unscanned_count="count_if(is_scanned IS NULL)",
    )
