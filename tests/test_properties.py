"""Test invariants that hold for any input data, partitioning and session configuration."""

import math

import pytest

from parcelproof import Audit
from parcelproof.queries import QUERIES
from parcelproof.reports import calibration, causes, leakage, payables
from parcelproof.session import session_conf
from parcelproof.sources.folders import materialize
from parcelproof.sources.schemas import INPUT_TABLES
from tests.support.compare import assert_same_rows, run_reference_sql, to_records
from tests.support.messy import generate_boundary_tables
from tests.support.tables import write_tables


def total(df, column):
    return df.selectExpr(f"sum({column})").first()[0]


@pytest.fixture(scope="module", params=["extreme", "empty"])
def odd_folder(request, tmp_path_factory):
    tables = (
        generate_boundary_tables(11)
        if request.param == "extreme"
        else dict.fromkeys(INPUT_TABLES, [])
    )
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.mark.parametrize(
    "name",
    [
        "shipment_audit",
        "shipment_billing",
        "invoice_fees",
        "quarterly_review",
        "month_end_accruals",
        "tolerance_sweep",
    ],
)
def test_matches_reference_sql_on_edge_case_data(spark, odd_folder, name):
    assert_same_rows(
        QUERIES[name](spark, odd_folder), run_reference_sql(odd_folder, name)
    )


def test_outlier_scores_are_finite_on_edge_case_data(spark, odd_folder):
    scores = to_records(QUERIES["invoice_outlier_scores"](spark, odd_folder))
    invoices = set(
        run_reference_sql(odd_folder, "invoice_lines")["invoice_number"].to_pylist()
    ) - {None}
    assert sorted(row["invoice_number"] for row in scores) == sorted(invoices)
    assert all(math.isfinite(row["outlier_score"]) for row in scores)


def test_audit_is_independent_of_row_order_partitioning_and_session_config(
    spark, messy_audit
):
    repartitioned = {
        t: materialize(messy_audit.inputs[t].repartition(5)) for t in INPUT_TABLES
    }
    conf_overrides = {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_conf(spark, conf_overrides):
        actual_df = Audit(messy_audit.inputs.replacing(repartitioned)).shipment_audit
        assert_same_rows(actual_df, messy_audit.shipment_audit)


def test_report_amounts_and_parcel_counts_reconcile_with_audit(messy_audit):
    recoverable = total(messy_audit.shipment_audit, "total_recoverable_usd")
    claimed = total(messy_audit.dispute_findings, "recoverable_usd")
    assert (
        total(leakage.unclaimed_recovery(messy_audit), "unclaimed_usd")
        == recoverable - claimed
    )
    assert (
        total(payables.invoice_payment_review(messy_audit), "disputed_usd") == claimed
    )

    total_sample_weight = total(calibration.review_sample(messy_audit), "sample_weight")
    assert total_sample_weight == pytest.approx(messy_audit.shipment_audit.count())

    for row in causes.overcharge_breakdown(messy_audit).collect():
        assert sum(row[-4:]) == row.base_rate_variance_usd
