"""Build one claim per parcel and anomaly code in a single pass over the audit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from parcelproof.audit import layouts
from parcelproof.audit.anomalies import ANOMALIES, GATE_NAMES, Anomaly
from parcelproof.functions import (
    case,
    derive,
    fill_template,
    literal,
    money,
    split_list,
)

# The audit columns that ``claims`` reads.
CLAIM_INPUTS = (
    "anomaly_codes",
    *(column for kind in ANOMALIES for column in kind.claims),
)


def parcel_claim_amount(gate: int | None = None) -> str:
    """Return SQL for an audit row's total claim amount, optionally limited to one gate."""
    anomalies = [kind for kind in ANOMALIES if gate in (None, kind.gate)]
    return money(
        " + ".join(f"IF({kind.flag}, {_claim_amount(kind)}, 0)" for kind in anomalies)
    )


def claims(audit: DataFrame) -> DataFrame:
    """Explode audit rows by anomaly code, adding each code's gate and ``recoverable_usd``."""
    return derive(
        derive(audit, anomaly_code=f"explode({split_list('anomaly_codes')})"),
        gate_number=_case_by_anomaly_code(lambda kind: str(kind.gate)),
        recoverable_usd=_case_by_anomaly_code(_claim_amount),
    )


def dispute_findings(audit: DataFrame) -> DataFrame:
    """Return claims with evidence and denormalized shipment details, so disputes need no join."""
    return derive(
        claims(audit),
        anomaly_id="concat(tracking_id, '::', anomaly_code)",
        gate_name=_case_by_anomaly_code(lambda kind: literal(GATE_NAMES[kind.gate])),
        dispute_evidence=_case_by_anomaly_code(
            lambda kind: fill_template(kind.evidence)
        ),
        shipment_total_recoverable_usd="total_recoverable_usd",
        shipment_anomaly_codes="anomaly_codes",
        shipment_anomaly_count="anomaly_count",
    ).selectExpr(*layouts.DISPUTE_FINDINGS_COLUMNS)


def _claim_amount(kind: Anomaly) -> str:
    return money(" + ".join(kind.claims) or "0")


def _case_by_anomaly_code(build_expr: Callable[[Anomaly], str]) -> str:
    return case(
        (f"anomaly_code = {literal(kind.code)}", build_expr(kind)) for kind in ANOMALIES
    )
