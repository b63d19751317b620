"""JSON export of the claims to be filed through the dispute workflow."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from parcelproof.functions import derive, keep, money, one_of, project
from parcelproof.sources.folders import Folder

FILED_PRIORITIES = ("P1_FILE_IMMEDIATELY", "P2_FILE_WEEKLY_BATCH")
PACKET_KEY = ("carrier_code", "primary_invoice_number", "dispute_priority")

EXPORT_FOLDER = "dispute_packets"
EARLIER_EXPORTS = "_earlier_exports"

_FINDING_FIELDS = {
    "anomaly_id": "string",
    "tracking_id": "string",
    "anomaly_code": "string",
    "recoverable_usd": "decimal(18,2)",
    "dispute_evidence": "string",
}


def export_packets(findings: DataFrame, output: str) -> str:
    """Write one JSON line per carrier, invoice and priority, and return the export path.

    Each document lists all its findings by descending amount, including null fields. Documents are
    streamed to disk from sorted rows, so they can be of any size.

    ``<output>/dispute_packets`` holds only the latest completed export. The previous one is
    archived in ``<output>/_earlier_exports`` as a record of what was filed.
    """
    folder = Folder(findings.sparkSession, output)
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = Folder(findings.sparkSession, f"{folder.location}/_export-{run_id}")
    _build_json_fragments(findings).write.option("maxRecordsPerFile", 0).text(
        staging.location, lineSep=" "
    )
    for name in staging.names():
        if name.endswith(".txt"):
            staging.rename(name, f"{name.removesuffix('.txt')}.json")
    if folder.has(EXPORT_FOLDER):
        folder.rename(EXPORT_FOLDER, f"{EARLIER_EXPORTS}/until-{run_id}")
    folder.rename(f"_export-{run_id}", EXPORT_FOLDER)
    return f"{folder.location}/{EXPORT_FOLDER}"


def read_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dispute packets in an export folder."""
    finding_ddl = ", ".join(
        f"{name}: {dtype}" for name, dtype in _FINDING_FIELDS.items()
    )
    key_ddl = ", ".join(f"{key} string" for key in PACKET_KEY)
    return spark.read.json(
        folder, f"{key_ddl}, findings array<struct<{finding_ddl}>>", mode="FAILFAST"
    )


def packet_manifest(packets: DataFrame) -> DataFrame:
    """Return one row per packet with its counts, claim total and ordered anomaly ids."""
    sum_lambda = f"(total, finding) -> {money('total + finding.recoverable_usd')}"
    return project(
        packets,
        *PACKET_KEY,
        parcel_count="BIGINT(size(array_distinct(findings.tracking_id)))",
        finding_count="BIGINT(size(findings))",
        missing_evidence_count="finding_count - size(array_compact(findings.dispute_evidence))",
        claim_usd=f"aggregate(findings, {money('0')}, {sum_lambda})",
        anomaly_ids="findings.anomaly_id",
    )


def _build_json_fragments(findings: DataFrame) -> DataFrame:
    """Serialize each finding to be filed as a fragment that concatenates into JSON lines."""

    def to_json_expr(columns: Iterable[str]) -> str:
        return (
            f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
        )

    eligible = keep(findings, one_of("dispute_priority", FILED_PRIORITIES))
    order_by = "ORDER BY recoverable_usd DESC, anomaly_id"
    window = f"OVER (PARTITION BY {', '.join(PACKET_KEY)} {order_by})"
    ordered = derive(
        eligible.selectExpr(*PACKET_KEY, *_FINDING_FIELDS),
        is_first=f"lag(anomaly_id) {window} IS NULL",
        is_last=f"lead(anomaly_id) {window} IS NULL",
    )
    # monotonically_increasing_id() starts each partition at a multiple of 2^33.
    flagged = derive(ordered, opens_file=f"monotonically_increasing_id() % {2**33} = 0")
    header = f"""regexp_replace({to_json_expr(PACKET_KEY)}, '}}$', ',"findings":[')"""
    prefix = f"IF(is_first, IF(opens_file, '', '\\n') || {header}, ',')"
    return project(
        flagged,
        value=f"{prefix} || {to_json_expr(_FINDING_FIELDS)} || IF(is_last, ']}}', '')",
    )
