"""Detect outlier invoices, which may point to billing errors that no audit rule covers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.audit import billing
from parcelproof.audit.relations import Audit
from parcelproof.functions import derive, flag, literal, project, sum_money, summarize
from parcelproof.operators.joins import lookup_join
from parcelproof.operators.ranking import add_row_number
from parcelproof.quality.accounting import (
    INVOICE_RECONCILIATION,
    reconcile_invoice_lines,
)
from parcelproof.sources.folders import materialize

# Features of each charge line; null where a feature cannot be computed for the line.
FEATURES = {
    "weight": "ln(billed_weight_lbs)",
    "rate": "ln(billed_base_rate_usd)",
    "fuel": "ln(try_divide(billed_fuel_surcharge_usd, billed_base_rate_usd))",
    "fees": "signum(accessorial_usd) * log1p(abs(accessorial_usd))",
    "rebills": flag("tracking_id != '' AND invoice_number != primary_invoice_number"),
    "credits": "billed_total_usd < 0",
    "bad_totals": INVOICE_RECONCILIATION.violated,
}

# Variance below this threshold is rounding noise, so the feature is treated as constant.
_VARIANCE_EPSILON = 1e-12


def invoice_outlier_scores(audit: Audit) -> DataFrame:
    """Rank every invoice by how far its mean line features deviate from the population means.

    Each feature's ``_z`` column is that deviation in standard errors. The standard error includes
    both between-invoice variance and sampling variance, so that an invoice with few lines does not
    stand out by chance. ``outlier_score`` is the Euclidean norm of the z-scores.
    """
    invoices = materialize(_aggregate_features(audit))
    stats = summarize(
        invoices, [], **{name: _population_stats(name) for name in FEATURES}
    ).first()

    def z_score_expr(feature: str) -> str:
        mean, variance, variance_of_means, invoices_per_line = stats[feature]
        if variance is None or variance < _VARIANCE_EPSILON:
            return "0D"
        between_variance = max(variance_of_means - variance * invoices_per_line, 0.0)
        count = f"nullif({feature}.lines, 0)"
        std_error = f"sqrt({between_variance}D + {variance}D / {count})"
        return f"coalesce(round(({feature}.total / {count} - ({mean}D)) / {std_error}, 4), 0)"

    z_scores = project(
        invoices,
        "invoice_number",
        "line_count",
        "billed_usd",
        **{f"{name}_z": z_score_expr(name) for name in FEATURES},
    )
    z_structs = ", ".join(
        f"struct(abs({name}_z) AS z, {literal(name)} AS trait)" for name in FEATURES
    )
    scored = derive(
        z_scores,
        outlier_score=f"round(sqrt({' + '.join(f'pow({name}_z, 2)' for name in FEATURES)}), 4)",
        strongest_trait=f"IF(outlier_score > 0, greatest({z_structs}).trait, NULL)",
    )
    ranked = add_row_number(
        scored, [], "struct(-outlier_score, invoice_number)", "outlier_rank"
    )
    return ranked.selectExpr(
        "invoice_number",
        "outlier_rank",
        "outlier_score",
        "strongest_trait",
        *z_scores.columns[1:],
    )


def _aggregate_features(audit: Audit) -> DataFrame:
    lines = audit.invoice_lines.filter("invoice_number IS NOT NULL")
    primary_invoices = billing.aggregate_primary_charges(lines, claimed=()).selectExpr(
        "tracking_id", "primary_invoice_number"
    )
    reconciled = reconcile_invoice_lines(lines, audit.clean_fee_lines)
    line_features = derive(
        lookup_join(reconciled, primary_invoices, ["tracking_id"], probe=lines),
        **{name: f"DOUBLE({expr})" for name, expr in FEATURES.items()},
    )
    return summarize(
        line_features,
        ["invoice_number"],
        line_count="count(*)",
        billed_usd=sum_money("billed_total_usd"),
        **{
            name: f"struct(count({name}) AS lines, sum({name}) AS total, "
            f"sum({name} * {name}) AS squares)"
            for name in FEATURES
        },
    )


def _population_stats(feature: str) -> str:
    """Build SQL for a feature's line-level mean and variance, and the variance of invoice means."""
    count = f"nullif(sum({feature}.lines), 0)"
    mean = f"sum({feature}.total) / {count}"
    return f"""struct(
        {mean} AS mean,
        sum({feature}.squares) / {count} - pow({mean}, 2) AS variance,
        sum(try_divide(pow({feature}.total, 2), {feature}.lines)) / {count} - pow({mean}, 2) AS spread,
        count({feature}.total) / {count} AS invoices_per_line
    )"""
