"""Test the shuffle cost, file layout and session side effects of writing results."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from parcelproof import Audit
from parcelproof.plans.results import Results
from tests.support.shipper import ShipmentDataBuilder
from tests.support.work import work_done


def test_store_limits_shuffle_and_sorts_files_by_key(spark, as_if_large, tmp_path):
    builder = ShipmentDataBuilder()
    for i in range(2000):
        builder.scan(f"T{i}")
        builder.edi(f"T{i}", base="41.60" if i % 3 else "11.60")
    audit = Audit.of(spark, builder.write(tmp_path))
    results = Results(spark, tmp_path / "results")
    with work_done(spark, tmp_path) as metrics:
        results.store(audit)
    # The budget covers scan and line IDs (to detect duplicates), full rows and stored keys.
    assert metrics.rows_shuffled < 5.5 * 2000

    files = (tmp_path / "results" / "shipment_audit").glob("*/audit_status=*/*.parquet")
    ids_per_file = [pq.read_table(file)["tracking_id"].to_pylist() for file in files]
    assert sum(map(len, ids_per_file)) == 2000 and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_store_does_not_modify_shared_session_config(spark, tmp_path, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    initial_conf = spark.conf.getAll
    captured_confs = []

    def capture_conf_and_write(writer, *args, **kwargs):
        captured_confs.append(spark.conf.getAll)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_conf_and_write)
    parcels_df = spark.range(20).selectExpr(
        "concat('T', id) AS tracking_id",
        "IF(id % 2 = 0, 'CLEAN', 'UNRATEABLE_NO_TARIFF_MATCH') AS audit_status",
    )
    results = Results(spark, tmp_path)
    results.store_audit(parcels_df)
    assert captured_confs == [initial_conf]
    assert sorted(results["shipment_audit"].read().collect()) == sorted(
        parcels_df.collect()
    )
