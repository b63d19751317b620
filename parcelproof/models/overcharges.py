"""Predict overcharge risk from billing features alone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from parcelproof.audit import billing, gates
from parcelproof.audit.relations import Audit
from parcelproof.functions import case, derive, literal, project, summarize
from parcelproof.models.lateness import TRAINING_CUTOFF
from parcelproof.models.linear import predict_probability
from parcelproof.operators.joins import lookup_join
from parcelproof.sources.folders import materialize

# Bills that share this key should have the same base rate.
_CHARGE_GROUP_KEY = (
    "xxhash64(carrier_code, service_level_billed, zone_billed, ceil(billed_weight_lbs), "
    "trunc(coalesce(DATE(actual_delivery_timestamp), primary_invoice_date), 'quarter'))"
)

_FEATURES = {
    "carrier": "carrier_code",
    "service": "service_level_billed",
    "distance": "zone_billed",
    "channel": "primary_source_channel",
    "weight_band": "INT(2 * log2(billed_weight_lbs))",
    "premium_band": "width_bucket(try_divide(billed_base_rate_usd, going_rate), 0.95, 1.15, 10)",
}


def overcharge_risk_model(
    audit: Audit, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on audited parcels scanned before ``trained_before`` and score bills with no scan.

    Audited parcels scanned on or after that date are also scored, as ``HOLDOUT`` rows with their
    true label, to show how reliable the ``UNSCANNED`` predictions are.
    """
    charges = materialize(billing.aggregate_primary_charges(audit.invoice_lines))
    priced = audit.contract.price_base(audit.parcels)
    audited = gates.base_rate(gates.join_charges(priced, charges), audit.settings)
    labels = audited.filter("base_rate_variance_usd IS NOT NULL").selectExpr(
        "tracking_id", "scan_date", "is_base_rate_overcharge"
    )
    dataset_splits = (
        ("is_scanned IS NULL", "'UNSCANNED'"),
        (f"scan_date >= {literal(trained_before)}", "'HOLDOUT'"),
        (f"scan_date < {literal(trained_before)}", "'TRAINING'"),
    )
    scanned = derive(audit.scanned_ids, is_scanned="true").join(
        labels, "tracking_id", "left"
    )
    bills = materialize(
        project(
            _with_modal_rate(charges).join(scanned, "tracking_id", "left"),
            "tracking_id",
            "is_base_rate_overcharge",
            row_set=case(dataset_splits),
            **_FEATURES,
        )
    )
    return predict_probability(
        training=bills.filter("row_set = 'TRAINING'"),
        scored=bills.filter("row_set != 'TRAINING'"),
        categories=list(_FEATURES),
        label="is_base_rate_overcharge",
        name="overcharge_probability",
    ).selectExpr(
        "tracking_id", "row_set", "is_base_rate_overcharge", "overcharge_probability"
    )


def _with_modal_rate(charges: DataFrame) -> DataFrame:
    """Add ``going_rate``, the most frequently billed base rate in each charge group."""
    keyed = derive(charges, kind=_CHARGE_GROUP_KEY)
    rate_counts = summarize(
        keyed.filter("billed_base_rate_usd > 0"),
        ["kind", "billed_base_rate_usd"],
        bills="count(*)",
    )
    mode_expr = "min_by(billed_base_rate_usd, struct(-bills, billed_base_rate_usd))"
    return lookup_join(
        keyed, summarize(rate_counts, ["kind"], going_rate=mode_expr), ["kind"]
    )
