"""Tests for dispute findings, evidence text, and dispute packet export."""

import json
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from parcelproof.audit.anomalies import ANOMALIES
from parcelproof.plans import export
from parcelproof.queries import QUERIES
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    run_reference_sql,
    to_records,
)


@pytest.fixture(scope="module")
def expected(messy):
    return run_reference_sql(messy, "finding_facts")


def test_stored_findings_match_reference_sql(spark, messy, expected):
    findings_df = QUERIES["dispute_findings"](spark, messy)
    comparable_df = findings_df.drop("gate_name", "dispute_evidence")
    assert_same_rows(comparable_df, expected.select(comparable_df.columns))
    assert set(expected["anomaly_code"].to_pylist()) == {
        anomaly.code for anomaly in ANOMALIES
    }
    gates = index_by_key(
        findings_df.select("gate_number", "gate_name").distinct(), "gate_number"
    )
    assert len({row["gate_name"] for row in gates.values()}) == 5


def test_evidence_contains_all_facts_or_is_null(spark, messy, expected):
    expected_by_id = index_by_key(expected, "anomaly_id")
    rows = to_records(QUERIES["dispute_evidence"](spark, messy))
    assert len(rows) == len(expected_by_id) and {
        row["has_evidence"] for row in rows
    } == {True, False}
    for row in rows:
        expected_row = expected_by_id[f"{row['tracking_id']}::{row['anomaly_code']}"]
        assert (
            row["has_evidence"]
            == expected_row["has_evidence"]
            == bool(row["dispute_evidence"])
        )
        if row["has_evidence"]:
            assert [
                fact
                for fact in expected_row["facts"]
                if fact not in row["dispute_evidence"]
            ] == []


def expected_manifest(expected) -> dict:
    packets = defaultdict(list)
    for finding in to_records(expected):
        if finding["dispute_priority"].startswith(("P1", "P2")):
            packets[tuple(finding[column] for column in export.PACKET_KEY)].append(
                finding
            )
    return {
        key: (
            len({f["tracking_id"] for f in findings}),
            len(findings),
            sum(not f["has_evidence"] for f in findings),
            sum(f["recoverable_usd"] for f in findings),
            [
                anomaly_id
                for _, anomaly_id in sorted(
                    (-f["recoverable_usd"], f["anomaly_id"]) for f in findings
                )
            ],
        )
        for key, findings in packets.items()
    }


def manifest_to_dict(manifest_df) -> dict:
    return {tuple(row[:3]): tuple(row[3:]) for row in manifest_df.collect()}


def read_documents(export_dir) -> list[dict]:
    files = [file for file in Path(export_dir).rglob("[!._]*") if file.is_file()]
    lines = [line for file in files for line in file.open(encoding="utf-8")]
    return [json.loads(line, parse_float=Decimal) for line in lines]


def test_repeated_export_does_not_duplicate_claims_on_disk(
    spark, messy, expected, tmp_path
):
    for _ in range(2):
        manifest = manifest_to_dict(
            QUERIES["dispute_packet_export"](spark, messy, output=str(tmp_path))
        )
    assert manifest == expected_manifest(expected)

    documents = read_documents(tmp_path / export.EXPORT_FOLDER)
    assert len(documents) == len(manifest)
    claimed_usd = sum(
        f["recoverable_usd"] for document in documents for f in document["findings"]
    )
    assert claimed_usd == sum(packet[3] for packet in manifest.values())


def make_findings_without_invoice(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "'UPS' AS carrier_code",
        "STRING(NULL) AS primary_invoice_number",
        "'P1_FILE_IMMEDIATELY' AS dispute_priority",
        "format_string('T%05d', id) AS tracking_id",
        "'CODE' AS anomaly_code",
        "tracking_id || '::CODE' AS anomaly_id",
        "CAST(id % 7 AS DECIMAL(18, 2)) AS recoverable_usd",
        "IF(id % 2 = 0, NULL, 'a \\n \"quoted\" é}') AS dispute_evidence",
    )


def test_large_packet_exports_as_one_document_and_preserves_nulls(spark, tmp_path):
    export_dir = export.export_packets(
        make_findings_without_invoice(spark, 60_000), str(tmp_path)
    )
    (document,) = read_documents(export_dir)
    assert document["primary_invoice_number"] is None
    sort_keys = [(-f["recoverable_usd"], f["anomaly_id"]) for f in document["findings"]]
    assert sort_keys == sorted((-(n % 7), f"T{n:05}::CODE") for n in range(60_000))
    assert {f["dispute_evidence"] for f in document["findings"]} == {
        None,
        'a \n "quoted" é}',
    }


def test_failed_export_keeps_previous_output_and_empty_export_clears_it(
    spark, tmp_path
):
    export_dir = export.export_packets(
        make_findings_without_invoice(spark, 3), str(tmp_path)
    )
    failing_df = make_findings_without_invoice(spark, 9).filter(
        "IF(recoverable_usd = 6, raise_error('x'), true)"
    )
    with pytest.raises(PySparkException):
        export.export_packets(failing_df, str(tmp_path))
    assert [len(document["findings"]) for document in read_documents(export_dir)] == [3]
    export.export_packets(make_findings_without_invoice(spark, 0), str(tmp_path))
    assert (
        read_documents(export_dir) == []
        and export.read_packets(spark, export_dir).isEmpty()
    )
