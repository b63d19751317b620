"""End-to-end CLI tests, from loading input files to updating the claim ledger."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelproof import Inputs
from parcelproof.cli import DATA_PROBLEMS, ERROR, OK, main
from parcelproof.plans.results import Results
from parcelproof.sources.files import write_files
from parcelproof.sources.schemas import (
    COLUMNS,
    CONTRACT_TABLES,
    EDI_INVOICES,
    RAW_TABLES,
)
from tests.support.compare import index_by_key
from tests.support.shipper import ShipmentDataBuilder
from tests.support.tables import arrow_table, write_tables


def run(command: str, *extra_args: str) -> int:
    return main([*command.split(), *extra_args])


@pytest.fixture
def shipper():
    """Clean data that passes every check: one parcel billed correctly, one overcharged."""
    shipper = ShipmentDataBuilder()
    shipper.tables["accessorial_tariff"].pop()
    shipper.scan("RIGHT")
    shipper.edi("RIGHT")
    shipper.scan("DEAR")
    shipper.edi("DEAR", base="41.60")
    return shipper


def test_end_to_end_from_input_files_to_claim_ledger(spark, shipper, tmp_path, capsys):
    input_arg = f"--input {tmp_path}/in"
    output_arg = f"--output {tmp_path}/out"
    results = Results(spark, tmp_path / "out")
    inputs = Inputs.from_folder(spark, shipper.write(tmp_path / "given"))
    for table in CONTRACT_TABLES:
        write_files(inputs[table], f"{tmp_path}/contract/{table}.csv", "csv")
    for table in RAW_TABLES:
        write_files(inputs[table], f"{tmp_path}/landing/{table}", "json")

    assert run(f"load-contract --files {tmp_path}/contract {input_arg}") == OK
    assert run(f"ingest --landing {tmp_path}/landing {input_arg}") == OK
    assert run(f"build {input_arg} {output_arg}") == OK
    assert run(f"ledger {output_arg}") == OK

    capsys.readouterr()
    assert run(f"export {output_arg}") == OK
    (packet_path,) = Path(capsys.readouterr().out.strip()).glob("*.json")
    (finding,) = json.loads(packet_path.read_text())["findings"]
    assert (finding["anomaly_id"], finding["recoverable_usd"]) == (
        "DEAR::BASE_RATE_OVERCHARGE",
        30,
    )

    shipper.edi(
        "RIGHT", base="-1", fuel="0", invoice="CREDIT", invoice_date="2026-02-02"
    )
    credit = shipper.tables[EDI_INVOICES][-1]
    (tmp_path / "landing" / EDI_INVOICES / "later.json").write_text(
        json.dumps(credit, default=str)
    )
    pq.write_table(
        arrow_table(EDI_INVOICES, [credit]), tmp_path / f"{EDI_INVOICES}.parquet"
    )
    assert run(f"ingest --landing {tmp_path}/landing {input_arg}") == OK
    assert run(f"merge --delivery {tmp_path} {input_arg} {output_arg}") == OK
    assert run(f"compact shipment_audit {output_arg}") == OK
    assert len(results["shipment_audit"].folders()) == 1
    assert run(f"ledger {output_arg}") == OK
    states = dict(
        results["claim_ledger"].read().select("tracking_id", "claim_state").collect()
    )
    assert states == {"DEAR": "STANDING", "RIGHT": "NEW"}

    assert (
        run(f"check {input_arg} {output_arg} --suite accounting --store-failures")
        == DATA_PROBLEMS
    )
    failures_table = results["failures/shipment_audit.all.check_nonnegative_recovery"]
    assert set(index_by_key(failures_table.read())) == {"RIGHT"}

    amended_rate = "UPS,GROUND,2,7,7,41.60,2026-01-01,2026-12-31"
    (tmp_path / "rates.csv").write_text(
        f"{','.join(COLUMNS['rate_card'])}\n{amended_rate}\n"
    )
    assert run(f"amend --rates {tmp_path}/rates.csv {input_arg}") == OK
    assert run(f"rebuild {input_arg} {output_arg}") == OK
    assert set(index_by_key(results["dispute_findings"].read())) == {"RIGHT"}


def test_list_query_and_sql_commands(spark, shipper, tmp_path, capsys):
    input_arg = f"--input {shipper.write(tmp_path / 'in')}"
    assert run("list") == OK and "gate_weight" in capsys.readouterr().out

    tolerance_arg = "--set weight_variance_tolerance_lbs=0.5"
    assert (
        run(f"query gate_weight {input_arg} {tolerance_arg} --to {tmp_path}/flags")
        == OK
    )
    assert all(pq.read_table(tmp_path / "flags")["is_weight_inflation"].to_pylist())

    assert (
        run(f"sql {input_arg}", "SELECT sum(billed_total_usd) FROM invoice_lines") == OK
    )
    assert "56.68" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("invoice-lines", "invoice_lines", 2),
        ("pricing", "priced_scans", 2),
        ("duplicates", "duplicate_alerts/0*", 0),
        ("weekly-spend", "weekly_spend/0*", 1),
        ("pairs", "scan_invoice_pairs/0*", 2),
        ("audit", "shipment_audit/0*", 2),
    ],
)
def test_streaming_job_writes_expected_row_count(
    spark, shipper, tmp_path, job, table, rows
):
    for raw_table in RAW_TABLES:
        write_tables(tmp_path / raw_table, {raw_table: shipper.tables[raw_table]})
    input_arg = f"--input {shipper.write(tmp_path / 'in')}"
    assert (
        run(f"stream {job} --landing {tmp_path} {input_arg} --output {tmp_path}/out")
        == OK
    )
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == rows


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("", "raw_package_scans"),
        ("--set grace=5", "unknown setting"),
        ("--set 5", "NAME=VALUE"),
    ],
)
def test_errors_are_reported_on_stderr(spark, tmp_path, capsys, options, complaint):
    assert run(f"build --input {tmp_path} --output {tmp_path}/out {options}") == ERROR
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
