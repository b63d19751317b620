"""Test that streaming jobs match batch results despite out-of-order data and a crash."""

from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest

from parcelproof import Inputs
from parcelproof.plain_sql import build_standalone_sql
from parcelproof.plans.results import Results
from parcelproof.sources.schemas import RAW_TABLES
from parcelproof.streaming import intake, matching, monitors
from parcelproof.streaming.feeds import Feeds
from tests.support.compare import assert_same_rows, run_reference_sql, connect_duckdb
from tests.support.shipper import ShipmentDataBuilder
from tests.support.tables import arrow_table
from tests.support.work import work_done


@pytest.fixture
def results(spark, tmp_path):
    return Results(spark, tmp_path / "results")


@pytest.fixture
def replay(spark, messy, tmp_path):
    """Return a function that runs a job on three out-of-order batches, replaying the second."""

    def write_batches(*batch_ids):
        for table in RAW_TABLES:
            rows = pq.read_table(f"{messy}/{table}.parquet")
            (tmp_path / "landing" / table).mkdir(parents=True, exist_ok=True)
            for batch_id in batch_ids:
                batch_rows = rows.take(list(range(batch_id, len(rows), 3)))
                pq.write_table(
                    batch_rows, tmp_path / "landing" / table / f"{batch_id}.parquet"
                )

    def run_with_restart(start_query):
        feeds = Feeds(spark, f"{tmp_path}/landing", files_per_batch=1)
        write_batches(0, 1)
        start_query(feeds).awaitTermination()
        # Simulate a crash between writing the second batch's output and its checkpoint commit.
        (commits_dir,) = tmp_path.glob("results/*/_progress/commits")
        (commits_dir / "1").unlink()
        (commits_dir / ".1.crc").unlink()
        write_batches(2)
        restarted_query = start_query(feeds)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run_with_restart


def test_invoice_intake(spark, messy, replay, results):
    output_path = f"{results.location}/lines"
    replay(lambda feeds: intake.start_invoice_intake(feeds, output_path))
    assert_same_rows(
        spark.read.parquet(output_path), run_reference_sql(messy, "invoice_lines")
    )


def test_parcel_pricing(spark, messy, messy_audit, replay, results):
    output_path = f"{results.location}/priced"
    replay(
        lambda feeds: intake.start_parcel_pricing(
            feeds, messy_audit.inputs, output_path
        )
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_reference_sql(messy, "priced_scans")
    )


def test_duplicate_alerts(messy, replay, results):
    replay(lambda feeds: monitors.start_duplicate_alerts(feeds, results))
    assert_same_rows(
        results["duplicate_alerts"].read(), run_reference_sql(messy, "duplicate_alerts")
    )


def test_weekly_spend(messy, replay, results):
    replay(lambda feeds: monitors.start_weekly_spend(feeds, results))
    assert_same_rows(
        results["weekly_spend"].read(), run_reference_sql(messy, "weekly_spend")
    )


def test_scan_invoice_pairs(messy, replay, results):
    replay(lambda feeds: matching.start_scan_invoice_match(feeds, results))
    assert_same_rows(
        results["scan_invoice_pairs"].read(),
        run_reference_sql(messy, "scan_invoice_pairs"),
    )


def test_shipment_audit_is_correct_after_each_batch(
    messy, messy_audit, replay, results, tmp_path
):
    replay(
        lambda feeds: matching.start_shipment_audit(feeds, messy_audit.inputs, results)
    )
    assert results["shipment_audit"].version().number == 3
    connection = connect_duckdb(messy)
    for batch_id in range(3):
        for table in RAW_TABLES:
            input_glob = f"{tmp_path}/landing/{table}/[0-{batch_id}].parquet"
            connection.read_parquet(input_glob).create_view(table)
        expected = connection.sql(
            build_standalone_sql("shipment_audit")
        ).to_arrow_table()
        assert_same_rows(results["shipment_audit"].read(batch_id + 1), expected)


@pytest.mark.parametrize("job", ["shipment_audit", "scan_invoice_pairs"])
def test_batch_read_volume_does_not_grow_with_history(spark, results, tmp_path, job):
    contract = Inputs.from_folder(
        spark, ShipmentDataBuilder().write(tmp_path / "contract")
    )
    feeds = Feeds(spark, f"{tmp_path}/landing")

    def ingest_batch(batch_name, days, parcels_per_day):
        builder = ShipmentDataBuilder()
        for day, i in product(days, range(parcels_per_day)):
            builder.scan(f"{batch_name}{day}-{i}", scan_timestamp=f"{day} 00:00")
            builder.edi(f"{batch_name}{day}-{i}", invoice_date=day)
            builder.edi("HOUSE", invoice=f"{batch_name}{i}", invoice_date=day)
        for table in RAW_TABLES:
            (tmp_path / "landing" / table).mkdir(parents=True, exist_ok=True)
            rows = arrow_table(table, builder.tables[table])
            pq.write_table(rows, tmp_path / "landing" / table / f"{batch_name}.parquet")
        with work_done(spark, tmp_path) as metrics:
            if job == "shipment_audit":
                matching.start_shipment_audit(
                    feeds, contract, results
                ).awaitTermination()
            else:
                matching.start_scan_invoice_match(feeds, results).awaitTermination()
        return metrics

    ingest_batch("FIRST", ["2020-01-06"], parcels_per_day=70)
    early_metrics = ingest_batch(
        "EARLY", ["2021-01-04", "2027-01-04"], parcels_per_day=5
    )
    ingest_batch("HISTORY", ["2024-01-01", "2025-01-06"], parcels_per_day=5000)
    late_metrics = ingest_batch(
        "LATER", ["2022-01-03", "2028-01-03"], parcels_per_day=5
    )
    assert results[job].read().count() == 10_090
    assert (
        late_metrics.rows_read == early_metrics.rows_read
        and late_metrics.bytes_read < 1.1 * early_metrics.bytes_read
    )


def test_row_payloads_bypass_audit_state_store(spark, results, tmp_path):
    builder, rng = ShipmentDataBuilder(), Random(0)
    for i in range(200):
        builder.scan(f"T{i}")
        # Use a random 10,000-character document name so shuffle compression cannot shrink it.
        builder.portal(f"T{i}", extraction_source=rng.randbytes(5000).hex())
    folder = builder.write(tmp_path / "given")
    feeds = Feeds(spark, f"{tmp_path}/landing")
    for table in RAW_TABLES:
        (tmp_path / "landing" / table).mkdir(parents=True)
        rows = arrow_table(table, builder.tables[table])
        pq.write_table(rows, tmp_path / "landing" / table / "rows.parquet")
    contract = Inputs.from_folder(spark, folder)
    with work_done(spark, tmp_path) as metrics:
        matching.start_shipment_audit(feeds, contract, results).awaitTermination()
    assert_same_rows(
        results["shipment_audit"].read(), run_reference_sql(folder, "shipment_audit")
    )
    assert metrics.bytes_shuffled < 1.5 * 200 * 10_000
