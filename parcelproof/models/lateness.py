"""Predict late deliveries from the data available at dock departure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from parcelproof.audit import gates
from parcelproof.audit.relations import Audit
from parcelproof.functions import literal, project
from parcelproof.models.linear import predict_probability
from parcelproof.sources.folders import materialize

TRAINING_CUTOFF = date(2026, 7, 1)

# Use only scan and contract data, since no invoice exists at departure time.
_FEATURES = {
    "carrier": "carrier_code",
    "service": "service_level",
    "distance": "zone",
    "warehouse": "origin_warehouse",
    "weekday": "weekday(DATE(dock_departure_timestamp))",
    "season": "month(scan_date)",
}


def late_delivery_model(
    audit: Audit, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on parcels scanned before ``trained_before`` and score those scanned on or after it.

    ``is_late`` is the actual outcome, refundable or not, and is null until a delivery is reported.
    """
    guaranteed_parcels = audit.contract.add_zone(audit.delivery_checked).filter(
        "scan_date IS NOT NULL AND guaranteed_delivery_timestamp IS NOT NULL"
    )
    is_late_expr = gates.is_late(audit.settings.sla_grace_minutes)
    parcels = materialize(
        project(
            guaranteed_parcels,
            "tracking_id",
            is_late=f"IF(actual_delivery_timestamp IS NULL, NULL, {is_late_expr})",
            is_history=f"scan_date < {literal(trained_before)}",
            **_FEATURES,
        )
    )
    return predict_probability(
        training=parcels.filter("is_history AND is_late IS NOT NULL"),
        scored=parcels.filter("NOT is_history"),
        categories=list(_FEATURES),
        label="is_late",
        name="late_probability",
    ).selectExpr("tracking_id", "is_late", "late_probability")
