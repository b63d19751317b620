"""Tests for reading inputs, validating their schemas, and parsing settings."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelproof import Audit, Inputs, Settings
from parcelproof.session import configure_shuffle_partitions
from parcelproof.sources.schemas import SCANS, SchemaError
from tests.support.shipper import ShipmentDataBuilder
from tests.support.tables import arrow_table


@pytest.fixture
def with_scans(tmp_path):
    """Return a function that writes a one-scan input with column overrides (None drops a column)."""

    def write_inputs(**overrides):
        shipper = ShipmentDataBuilder()
        shipper.scan("A")
        input_dir = shipper.write(tmp_path)
        scans = arrow_table(SCANS, shipper.tables[SCANS])
        columns = dict(zip(scans.column_names, scans.columns)) | overrides
        output_columns = {
            name: values for name, values in columns.items() if values is not None
        }
        pq.write_table(pa.table(output_columns), f"{input_dir}/{SCANS}.parquet")
        return input_dir

    return write_inputs


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"origin_zip": None}, "origin_zip is missing"),
        ({"dest_zip": [1001]}, "dest_zip is bigint"),
        ({"actual_scale_weight": [5.0]}, "actual_scale_weight is double"),
        ({"expected_cost": [Decimal("1.005")]}, "expected_cost is decimal"),
        (
            {"scan_timestamp": pa.array([0], pa.timestamp("us", "UTC"))},
            "not timestamp_ntz",
        ),
    ],
)
def test_incompatible_schemas_are_rejected(spark, with_scans, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        Audit.of(spark, with_scans(**columns))


def test_schema_is_revalidated_after_file_changes(spark, with_scans):
    input_dir = with_scans()
    assert [Audit.of(spark, input_dir).clean_scans.count() for _ in range(2)] == [1, 1]
    with pytest.raises(SchemaError, match="origin_zip is missing"):
        Audit.of(spark, with_scans(origin_zip=None))


def test_extra_columns_and_compatible_numeric_types_are_accepted(spark, with_scans):
    input_dir = with_scans(
        actual_scale_weight=[Decimal("5.25")], package_length_in=[3], note=["x"]
    )
    scan = Audit.of(spark, input_dir).clean_scans.first()
    assert (scan.actual_scale_weight_lbs, scan.package_volume_cuin) == (
        Decimal("5.25"),
        300,
    )


def test_catalog_table_names_can_be_overridden(spark, with_scans):
    spark.read.parquet(f"{with_scans()}/{SCANS}.parquet").createOrReplaceGlobalTempView(
        "weighings"
    )
    inputs = Inputs.from_catalog(spark, "global_temp", {SCANS: "weighings"})
    assert Audit(inputs).clean_scans.first().dest_zip3 == "010"


def test_unspecified_settings_use_defaults():
    overrides = {"fuel_variance_tolerance_usd": 0.1, "audit_carrier_code": " zvx"}
    assert Settings.from_overrides(overrides) == Settings(
        1, "0.05", Decimal("0.10"), 15, "ZVX"
    )


@pytest.mark.parametrize(
    "overrides",
    [
        {"grace": 5},
        {"sla_grace_minutes": "soon"},
        {"sla_grace_minutes": -1},
        {"weight_variance_tolerance_lbs": "nan"},
        {"audit_carrier_code": " "},
    ],
)
def test_invalid_settings_are_rejected(overrides):
    with pytest.raises(ValueError):
        Settings.from_overrides(overrides)


def test_shuffle_partitions_scale_with_input_unless_already_set(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for input_bytes, expected in ((2**20, None), (2**40, "32768"), (2**50, "32768")):
        configure_shuffle_partitions(session, input_bytes)
        assert session.conf.get(conf_key, None) == expected
