"""Audit calibration reports: tolerance sweeps, manual review samples and rate baselines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from parcelproof.audit import gates
from parcelproof.audit.contract import round_up_weight
from parcelproof.audit.relations import Audit
from parcelproof.functions import (
    derive,
    from_cents,
    literal,
    project,
    sum_money,
    summarize,
    to_cents,
)
from parcelproof.operators.ranking import top_n_per_group
from parcelproof.operators.statistics import trim_outliers

CANDIDATE_SETTINGS = {
    "weight_variance_tolerance_lbs": ("0.5", "1", "2", "3", "5"),
    "base_rate_variance_tolerance_usd": ("0", "0.05", "0.25", "1", "5"),
    "fuel_variance_tolerance_usd": ("0", "0.10", "0.25", "0.50", "1"),
    "sla_grace_minutes": ("0", "15", "30", "60", "240"),
}

# Maps each setting to a function that builds its flag predicate for a given value.
_FLAGS = {
    "weight_variance_tolerance_lbs": partial(gates.exceeds, "weight_variance_lbs"),
    "base_rate_variance_tolerance_usd": partial(
        gates.exceeds, "base_rate_variance_usd"
    ),
    "fuel_variance_tolerance_usd": partial(
        gates.exceeds, "fuel_surcharge_variance_usd"
    ),
    "sla_grace_minutes": gates.is_refundable,
}


def tolerance_sweep(
    audit: Audit, candidates: Mapping[str, Sequence[str]] = CANDIDATE_SETTINGS
) -> DataFrame:
    """Count the parcels that each candidate value of each setting would flag, in a single pass."""
    expected_df = audit.contract.add_commitment(audit.contract.price(audit.parcels))
    billed_columns = (
        "billed_weight_lbs",
        "billed_base_rate_usd",
        "billed_fuel_surcharge_usd",
    )
    billed_df = audit.with_primary_charge(expected_df, *billed_columns)
    variances_df = (
        billed_df.transform(gates.weight)
        .transform(gates.base_rate)
        .transform(gates.fuel)
    )

    def build_trial_expr(setting: str, candidate: Decimal) -> str:
        candidate_flag = _FLAGS[setting](candidate)
        current_flag = _FLAGS[setting](getattr(audit.settings, setting))
        return f"""struct(
            {literal(setting)} AS setting,
            CAST({literal(candidate)} AS DECIMAL(8, 2)) AS candidate,
            count_if({candidate_flag}) AS flagged_count,
            {sum_money("billed_total_usd", where=candidate_flag)} AS flagged_billed_usd,
            count_if({candidate_flag}) - count_if({current_flag}) AS change_from_default
        )"""

    trial_exprs = (
        build_trial_expr(name, Decimal(value))
        for name in candidates
        for value in candidates[name]
    )
    trials_df = summarize(variances_df, [], trials=f"array({', '.join(trial_exprs)})")
    return trials_df.selectExpr("inline(trials)")


def review_sample(
    audit: Audit, per_stratum: int = 25, seed: str = "review:"
) -> DataFrame:
    """Sample parcels for manual review, stratified by audit status and warehouse.

    The sample takes the lowest SHA-256 hashes of the seed followed by the tracking ID, so an
    external auditor can reproduce it with any tool. ``sample_weight`` is the number of parcels
    that each sampled row represents.
    """
    stratum_keys = ["audit_status", "origin_warehouse"]
    sample_df = top_n_per_group(
        audit.shipment_audit.selectExpr(
            "tracking_id", *stratum_keys, "total_recoverable_usd"
        ),
        stratum_keys,
        order=f"sha2(concat({literal(seed)}, tracking_id), 256)",
        count=per_stratum,
        name="sample_rank",
        stratum_count="count(*)",
    )
    return project(
        sample_df,
        "tracking_id",
        *stratum_keys,
        "sample_rank",
        "stratum_count",
        sample_weight=f"stratum_count / least(stratum_count, {per_stratum})",
        total_recoverable_usd="total_recoverable_usd",
    )


def trimmed_charge_baselines(audit: Audit, deviations: int = 3) -> DataFrame:
    """Compute the mean base rate per charge group from invoices alone, excluding outliers."""
    group_keys = [
        "carrier_code",
        "service_level_billed",
        "zone_billed",
        "billed_pounds",
        "invoice_year",
    ]
    charges_df = derive(
        audit.invoice_lines.filter("billed_base_rate_usd > 0"),
        billed_pounds=round_up_weight("billed_weight_lbs"),
        invoice_year="year(invoice_date)",
        cents=to_cents("billed_base_rate_usd"),
    ).dropna(subset=group_keys)
    prices_df = derive(
        trim_outliers(charges_df, group_keys, "cents", deviations),
        kept_lines="IF(dropped_in IS NULL, frequency, 0)",
        kept_usd=from_cents("IF(dropped_in IS NULL, cents, NULL)"),
    )
    # Round the mean half up to whole cents, using integer division to avoid double rounding.
    total_cents_expr = "sum(CAST(cents AS DECIMAL(14, 0)) * kept_lines)"
    mean_cents_expr = (
        f"(2 * {total_cents_expr} + sum(kept_lines)) div (2 * sum(kept_lines))"
    )
    return summarize(
        prices_df,
        group_keys,
        line_count="sum(frequency)",
        kept_count="sum(kept_lines)",
        round_count="coalesce(max(dropped_in), 0)",
        baseline_usd=from_cents(mean_cents_expr),
        min_kept_usd="min(kept_usd)",
        max_kept_usd="max(kept_usd)",
    )
