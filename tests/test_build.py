"""Test end-to-end runs: their stored output and the state left by a failed or interrupted run."""

import pytest

from parcelproof import Audit
from parcelproof.audit.relations import LAYERS
from parcelproof.plans.incremental import reaudit_batch
from parcelproof.plans.results import Results
from parcelproof.plans.views import VIEWS
from parcelproof.sources.schemas import INPUT_TABLES, RAW_TABLES
from tests.support.compare import assert_same_rows
from tests.support.shipper import ShipmentDataBuilder


@pytest.fixture
def results(spark, tmp_path):
    return Results(spark, tmp_path)


def test_catalog_views_reflect_latest_registration(spark, messy_audit, results):
    for condition in ("false", "zone = 5"):
        audit = messy_audit.using(
            shipment_audit=messy_audit.shipment_audit.filter(condition)
        )
        results.store(audit)
        results.register("default")
        assert_same_rows(
            spark.table("default.dispute_findings"), audit.dispute_findings
        )


def test_registered_views_expose_merged_rows_and_materialized_relations(
    spark, results, tmp_path
):
    builder = ShipmentDataBuilder()
    for tracking_id in ("KEPT", "BILLED_LATER", "WEIGHED_AGAIN"):
        builder.scan(tracking_id)
    before = Audit.of(spark, builder.write(tmp_path / "before"))
    results.store(before)
    results.store_relations(before)
    results.register("default")

    builder.scan("NEW")
    builder.scan("WEIGHED_AGAIN", actual_scale_weight="9")
    builder.edi("BILLED_LATER", base="41.60")
    after = Audit.of(spark, builder.write(tmp_path / "after"))
    batch = [
        after.inputs[table].filter("tracking_id != 'KEPT'") for table in RAW_TABLES
    ]
    reopened = Results(spark, results.location)
    reaudit_batch(reopened["shipment_audit"], after, batch)
    reopened.store_findings()

    new_session = spark.newSession()
    for name in LAYERS["marts"]:
        assert_same_rows(new_session.table(f"default.{name}"), after.relation(name))
    assert {name: new_session.table(f"default.{name}").columns for name in VIEWS} == {
        name: before.relation(name).columns for name in VIEWS
    }
    assert new_session.table("default.clean_scans").count() == 3
    reopened.store(after)
    assert new_session.table("default.clean_scans").count() == 5
