"""Tests for file ingestion: lossless round trips and handling of malformed records."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from parcelproof import Inputs
from parcelproof.plans import loading
from parcelproof.plans.results import Results
from parcelproof.quality import profile
from parcelproof.sources import files
from parcelproof.sources.schemas import (
    CONTRACT_TABLES,
    FEES,
    RAW_TABLES,
    SCANS,
    SchemaError,
)
from tests.support.compare import assert_same_rows, index_by_key, format_values
from tests.support.shipper import ShipmentDataBuilder

FUEL_HEADER = "carrier_code,week_start_date,week_end_date,fuel_surcharge_pct\n"

# Synthetic malformed scan records, each mapped to the start of its expected rejection reason.
MALFORMED_SCANS = {
    '{"package_id": "cut off': "not one JSON object",
    '{"package_id": "A"} {"package_id": "B"}': "not one JSON object",
    '{"package_id": "A"}, {"package_id": "B"}': "not one JSON object",
    '{"package_id": "A", "package_id": "B"}': "not one JSON object",
    "null": "not one JSON object",
    '{"package_id": "A", "traking_id": "1"}': "unknown field traking_id",
    '{"tracking_id": {"a": 1}}': "tracking_id is no string",
    '{"tracking_id": [1, 2]}': "tracking_id is no string",
    '{"package_id": 1e3}': "package_id is no string",
    '{"dest_zip": 1.50}': "dest_zip is no string",
    '{"dest_address_cass_validated": "y"}': "dest_address_cass_validated is no boolean",
    '{"dest_address_cass_validated": 1}': "dest_address_cass_validated is no boolean",
    '{"actual_scale_weight": true}': "actual_scale_weight is no",
    '{"actual_scale_weight": [1]}': "actual_scale_weight is no",
    '{"actual_scale_weight": "heavy"}': "actual_scale_weight is no",
    '{"actual_scale_weight": 1.0005}': "actual_scale_weight is no",
    '{"expected_cost": 1e30}': "expected_cost is no",
    '{"scan_timestamp": "2026-01-05T08:00:00+02:00"}': "scan_timestamp is no",
    '{"scan_timestamp": "2026-02-30T08:00:00"}': "scan_timestamp is no",
}


def test_contract_load_is_lossless_and_writes_nothing_on_schema_error(spark, tmp_path):
    shipper = ShipmentDataBuilder()
    edge_cases = [
        None,
        "",
        " padded ",
        'a, "b"\\',
        "two\nlines",
        "région",
        "NULL",
        "\\N",
        "#",
    ]
    shipper.agree(
        "service_levels",
        *((f"#{n}", "GROUND", 1, True, text) for n, text in enumerate(edge_cases)),
    )
    source = Inputs.from_folder(spark, shipper.write(tmp_path / "given"))
    for table in CONTRACT_TABLES:
        files.write_files(source[table], f"{tmp_path}/csv/{table}.csv", "csv")

    target = Results(spark, tmp_path / "loaded")
    loading.load_contract(f"{tmp_path}/csv", target)
    report = loading.load_contract(f"{tmp_path}/csv", target)
    loaded = Inputs.from_folder(spark, target.location)
    for table in CONTRACT_TABLES:
        assert_same_rows(loaded[table], source[table])
    assert {check.column for check in report.failures} == {
        "service_level",
        "authorization_rule",
    }
    lines = index_by_key(
        profile.serialize_rows({"fuel_index": loaded["fuel_index"]}), "row_text"
    )
    assert "UPS|2026-01-12|2026-01-18|0.20000" in lines

    (tmp_path / "csv" / "new_fuel.csv").write_text(
        FUEL_HEADER + "UPS,2026-01-05,,high\n"
    )
    with pytest.raises(SchemaError, match="high"):
        loading.load_contract(
            f"{tmp_path}/csv", target, names={"fuel_index": "new_fuel"}
        )
    assert {target[table].version().number for table in CONTRACT_TABLES} == {2}


@pytest.mark.parametrize(
    "row",
    [
        "UPS,2026-01-05,2026-01-11,0.155555",
        "UPS,2026-01-05,2026-01-11,1000",
        "UPS,2026-01,2026-01-11,0.15",
        'UPS,2026-01-05,"",0.15',
        "UPS,2026-01-05,2026-01-11",
        "UPS,2026-01-05,2026-01-11,0,15",
    ],
)
def test_read_csv_rejects_lossy_casts_and_malformed_rows(spark, tmp_path, row):
    (tmp_path / "fuel.csv").write_text(f"{FUEL_HEADER}{row}\n")
    with pytest.raises(SchemaError):
        files.read_csv(spark, f"{tmp_path}/fuel.csv", "fuel_index")


def test_read_csv_rejects_reordered_columns(spark, tmp_path):
    header = "carrier_code,week_end_date,week_start_date,fuel_surcharge_pct\n"
    (tmp_path / "fuel.csv").write_text(f"{header}UPS,2026-01-11,2026-01-05,0.15\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="week_end_date"):
        files.read_csv(spark, f"{tmp_path}/fuel.csv", "fuel_index")


def test_raw_ingestion_is_lossless_and_idempotent(spark, messy, tmp_path):
    source = Inputs.from_folder(spark, messy)
    target = Results(spark, tmp_path / "loaded")
    for table in RAW_TABLES:
        files.write_files(source[table], f"{tmp_path}/landing/{table}", "json")
    for _ in range(2):
        assert not any(loading.ingest_raw_files(f"{tmp_path}/landing", target).values())
    for table in RAW_TABLES:
        assert_same_rows(target[table].read(), source[table])


def test_backlog_is_ingested_in_multiple_batches(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = Results(spark, tmp_path / "loaded")
    for table in RAW_TABLES:
        (landing_dir / table).mkdir(parents=True)
    for day in range(3):
        (landing_dir / SCANS / f"{day}.json").write_text(
            f'{{"package_id": "P{day}"}}\n' * 5
        )
    loading.ingest_raw_files(str(landing_dir), target, bytes_per_batch=50)
    assert target[SCANS].version().number == 3
    counts_df = target[SCANS].read().groupBy("package_id").count()
    assert dict(counts_df.collect()) == {"P0": 5, "P1": 5, "P2": 5}


def test_quarantines_malformed_records_and_ingests_late_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = Results(spark, tmp_path / "loaded")
    for table in RAW_TABLES:
        (landing_dir / table).mkdir(parents=True)
    valid_line = '{"package_id": "é📦", "dest_zip": "", "origin_zip": null, "actual_scale_weight": 1.5000}'
    (landing_dir / SCANS / "monday.json").write_text(
        "\n".join([valid_line, "", *MALFORMED_SCANS, valid_line])
    )
    assert loading.ingest_raw_files(str(landing_dir), target)[SCANS] == len(
        MALFORMED_SCANS
    )
    rejects = index_by_key(target[f"{SCANS}_rejects"].read(), "line")
    for line, reason in MALFORMED_SCANS.items():
        assert rejects[line]["problem"].startswith(reason)
        assert rejects[line]["file"].endswith("monday.json")

    late_file = landing_dir / SCANS / "from_last_year.json"
    late_file.write_text('{"package_id": "B"}')
    os.utime(late_file, (1e9, 1e9))
    assert loading.ingest_raw_files(str(landing_dir), target)[SCANS] == 0

    metrics = "row_count null_count distinct_count total_characters"
    stats = index_by_key(
        profile.column_profile({SCANS: target[SCANS].read()}), "column_name"
    )
    assert format_values(stats["package_id"], metrics) == "3 0 2 5"
    assert format_values(stats["dest_zip"], metrics) == "3 1 1 0"
    assert format_values(stats["actual_scale_weight"], metrics) == "3 1 1 None"
    stats = index_by_key(
        profile.column_profile({FEES: target[FEES].read()}), "column_name"
    )
    assert format_values(stats["tracking_id"], metrics) == "0 0 0 0"


def test_gzipped_landing_files_are_smaller_and_load_losslessly(spark, messy, tmp_path):
    source = Inputs.from_folder(spark, messy)
    target = Results(spark, tmp_path / "loaded")
    for table in RAW_TABLES:
        files.write_files(source[table], f"{tmp_path}/plain/{table}", "json")
        files.write_gzipped_json(source[table], f"{tmp_path}/landing/{table}")
    uncompressed_bytes, compressed_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob(f"{subdir}/*/part-*"))
        for subdir in ("plain", "landing")
    )
    assert compressed_bytes < uncompressed_bytes / 5
    assert not any(loading.ingest_raw_files(f"{tmp_path}/landing", target).values())
    for table in RAW_TABLES:
        assert_same_rows(target[table].read(), source[table])
