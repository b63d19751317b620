"""Tests for the physical plan properties that keep the audit fast on large inputs."""

import re

import pytest

from parcelproof.plans.results import Results
from parcelproof.queries import QUERIES
from parcelproof.session import session_conf

# HotSpot does not JIT-compile methods above this bytecode size, so they run interpreted per row.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, messy, explain):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, conf):
        yield lambda name, mode="formatted": explain(QUERIES[name](spark, messy), mode)


@pytest.mark.parametrize(
    ("name", "shuffles", "broadcasts"),
    [
        ("invoice_lines", 0, 0),
        ("priced_parcels", 1, 4),
        ("gate_rate_and_fuel", 2, 4),
        ("audit_triage", 4, 6),
    ],
)
def test_raw_tables_are_scanned_once_with_expected_exchanges(
    plan, name, shuffles, broadcasts
):
    plan_text = plan(name)
    assert plan_text.count("Arguments: hashpartitioning(tracking_id") == shuffles
    assert len(re.findall(r"\) BroadcastExchange", plan_text)) == broadcasts
    raw_scans = re.findall(r"/(raw_\w+)\.parquet", plan_text)
    assert raw_scans and len(raw_scans) == len(set(raw_scans))
    assert not re.search(
        "Python|Cartesian|NestedLoop|Window|SinglePartition", plan_text
    )


@pytest.mark.parametrize("name", ["shipment_audit", "dispute_evidence"])
def test_invoice_lists_add_a_two_column_scan_per_invoice_table(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Arguments: hashpartitioning(tracking_id") == 9
    assert len(re.findall(r"\) BroadcastExchange", plan_text)) == 6
    scans = re.findall(
        r"/(raw_\w+)\.parquet.*\n.*\nReadSchema: struct<(.*)>", plan_text
    )
    two_column_scans = [
        table for table, read_schema in scans if read_schema.count(":") == 2
    ]
    assert (
        sorted(two_column_scans) == ["raw_edi_invoices", "raw_portal_invoices"]
        and len(scans) == 6
    )
    assert not re.search(
        "Python|Cartesian|NestedLoop|Window|SinglePartition", plan_text
    )


def test_single_gate_query_prunes_columns_and_pushes_down_filters(plan):
    plan_text = plan("gate_weight")
    assert "PushedFilters: [IsNotNull(tracking_id)]" in plan_text
    assert not re.search(
        "fuel_surcharge|zone_billed|extraction_source|rate_card", plan_text
    )


def test_unused_collect_aggregates_are_pruned(plan):
    audit_plan = plan("shipment_audit")
    triage_plan = plan("audit_triage")
    for aggregate in ("collect_list(invoice_number", "collect_set("):
        assert aggregate in audit_plan and aggregate not in triage_plan


@pytest.mark.parametrize(
    "name", ["shipment_audit", "dispute_evidence", "check_clean_variance"]
)
def test_codegen_methods_stay_within_jit_limit(plan, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))
    assert max(map(int, method_sizes)) <= JIT_METHOD_LIMIT


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert "row_number(), 20, Partial" in plan("top_claims")


def test_findings_lookup_uses_partition_pruning_and_pushdown(
    spark, messy_audit, tmp_path, explain
):
    table = Results(spark, tmp_path)["dispute_findings"]
    table.replace(messy_audit.dispute_findings)
    plan_text = explain(
        table.read().filter("anomaly_code = 'WEIGHT_INFLATION' AND tracking_id = 'T1'")
    )
    assert re.search(r"PartitionFilters: .*WEIGHT_INFLATION", plan_text)
    assert "EqualTo(tracking_id,T1)" in plan_text
