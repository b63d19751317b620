"""Approximate profiling reports built from fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelproof.audit.relations import Audit
from parcelproof.functions import derive, month_start, project, summarize

# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch of this size has an error below 0.05% of the row count. A threshold of
# 0.15% therefore returns every value with at least 0.2% of the rows and none with under 0.1%.
_MAX_TRACKED_ITEMS = 6_000
_HEAVY_HITTER_MIN_SHARE = 0.0015

# Frequent-items sketches are merged in this many tasks before one task merges the results.
_MERGE_FAN_IN = 64

_BILLING_KEYS = ("tracking_id", "invoice_number", "dest_zip")


def approx_recovery_quantiles(
    audit: Audit, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate claim amount percentiles per reason code and overall (``ALL``)."""
    group_expr = "explode(array(anomaly_code, 'ALL'))"
    claims = project(audit.dispute_findings, "recoverable_usd", anomaly_code=group_expr)
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = summarize(
        claims,
        ["anomaly_code"],
        finding_count="count(*)",
        amounts=f"percentile_approx(recoverable_usd, array({fractions}), {_QUANTILE_ACCURACY})",
    )
    stack_args = ", ".join(f"{pct}, amounts[{i}]" for i, pct in enumerate(percentiles))
    return quantiles.selectExpr(
        "*",
        f"stack({len(percentiles)}, {stack_args}) AS (percentile, approx_recoverable_usd)",
    ).selectExpr(
        "anomaly_code", "percentile", "finding_count", "approx_recoverable_usd"
    )


def approx_billed_parcels(audit: Audit) -> DataFrame:
    """Estimate monthly and cumulative distinct billed tracking ids, per channel and for ``ALL``."""
    keys = ["invoice_month", "source_channel"]
    lines = audit.invoice_lines.filter("invoice_date IS NOT NULL AND tracking_id != ''")
    monthly = summarize(
        derive(lines, invoice_month=month_start("invoice_date")),
        keys,
        line_count="count(*)",
        ids=f"hll_sketch_agg(tracking_id, {_HLL_PRECISION})",
    )
    exploded = project(
        monthly,
        "invoice_month",
        "line_count",
        "ids",
        source_channel="explode(array(source_channel, 'ALL'))",
    )
    cumulative_hll = (
        "hll_union_agg(ids) OVER (PARTITION BY source_channel ORDER BY invoice_month)"
    )
    return project(
        summarize(
            exploded, keys, line_count="sum(line_count)", ids="hll_union_agg(ids)"
        ),
        *keys,
        "line_count",
        approx_parcel_count=_distinct_estimate("ids"),
        approx_to_date_count=_distinct_estimate(cumulative_hll),
    )


def approx_heavy_billing_keys(audit: Audit) -> DataFrame:
    """Find heavy-hitter tracking ids, invoices and destinations by estimated charge line count."""
    bucketed = derive(
        audit.invoice_lines, share=f"pmod(spark_partition_id(), {_MERGE_FAN_IN})"
    )
    sketches = summarize(
        bucketed,
        ["share"],
        lines="count(*)",
        **{
            key: f"approx_top_k_accumulate({key}, {_MAX_TRACKED_ITEMS})"
            for key in _BILLING_KEYS
        },
    )
    by_column = sketches.unpivot("lines", list(_BILLING_KEYS), "column_name", "sketch")
    merged = summarize(
        by_column,
        ["column_name"],
        total_line_count="sum(lines)",
        sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})",
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {_MAX_TRACKED_ITEMS})"
    return merged.selectExpr(
        "column_name",
        f"inline({top_k_expr}) AS (key_value, approx_line_count)",
        "total_line_count",
    ).filter(
        f"key_value IS NOT NULL AND approx_line_count >= {_HEAVY_HITTER_MIN_SHARE} * total_line_count"
    )


def _distinct_estimate(sketch: str) -> str:
    """Build a distinct count estimate that is unaffected by duplicates or partitioning.

    The self-union forces the estimate to use only the HLL registers. An unmerged sketch would use
    a running sum that depends on row order.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
