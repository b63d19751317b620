"""Test each data quality check against an equivalent reference SQL query."""

import pytest

from parcelproof.plain_sql import build_standalone_sql
from parcelproof.plans.results import Results
from parcelproof.plans.views import VIEWS
from parcelproof.quality import accounting, catalog
from parcelproof.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from parcelproof.quality.report import ChecksFailed, QualityReport
from parcelproof.queries import QUERIES
from tests.support.compare import (
    index_by_key,
    connect_duckdb,
    to_records,
    run_concurrently,
)
from tests.support.shipper import ShipmentDataBuilder

SUITE_QUERIES = {
    "source_checks": (catalog.SOURCE_CHECKS, 20),
    "contract_checks": (catalog.CONTRACT_CHECKS, 22),
    "staging_checks": (catalog.STAGING_CHECKS, 47),
    "intermediate_checks": (catalog.INTERMEDIATE_CHECKS, 32),
    "result_checks": (catalog.RESULT_CHECKS, 38),
    "quality_report": (catalog.ALL_CHECKS, 164),
}


def violations_sql(check) -> str:
    table, column = check.relation, check.column
    if isinstance(check, NotNull):
        return f"FROM {table} WHERE {column} IS NULL"
    if isinstance(check, Unique):
        return f"SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1"
    if isinstance(check, AcceptedValues):
        return f"SELECT DISTINCT {column} FROM {table} WHERE {column} NOT IN {list(check.values)}"
    if isinstance(check, Relationship):
        return f"FROM {table} ANTI JOIN {check.parent} USING ({column}) WHERE {column} NOTNULL"
    return {
        "check_recovery_conserved": f"FROM ({build_standalone_sql('check_recovery_conserved')}) "
        "WHERE NOT is_conserved",
        "check_code_count": "FROM shipment_audit "
        "WHERE anomaly_count != len(regexp_extract_all(anomaly_codes, '[A-Z_]+'))",
    }.get(check.name) or build_standalone_sql(check.name)


@pytest.fixture(scope="module")
def expected_failures(messy):
    connection = connect_duckdb(messy)
    for relation in (*VIEWS, "shipment_audit"):
        connection.sql(build_standalone_sql(relation)).create(relation)
    facts = connection.sql(build_standalone_sql("finding_facts"))
    facts.project("*, if(has_evidence, '', NULL) AS dispute_evidence").create(
        "dispute_findings"
    )
    return {
        check: len(connection.sql(violations_sql(check)))
        for check in catalog.ALL_CHECKS
    }


@pytest.fixture(scope="module")
def reports(spark, messy):
    return run_concurrently(
        lambda name: QUERIES[name](spark, messy).collect(), SUITE_QUERIES
    )


@pytest.mark.parametrize("name", SUITE_QUERIES)
def test_failure_counts_match_reference_sql(name, reports, expected_failures):
    checks, check_count = SUITE_QUERIES[name]
    expected = [
        (c.relation, c.column, c.name, expected_failures[c], expected_failures[c] == 0)
        for c in checks
    ]
    assert len(set(expected)) == check_count and {row[-1] for row in expected} == {
        True,
        False,
    }
    assert sorted(map(tuple, reports[name].result())) == sorted(expected)


@pytest.mark.parametrize(
    ("check", "failures", "offenders"),
    [
        (NotNull("child", "code"), 2, [None, None]),
        (Unique("child", "code"), 1, ["x", "x", "x"]),
        (AcceptedValues("child", "code", ("a", "it's")), 2, ["", "x", "x", "x"]),
        (Relationship("child", "code", "parent"), 4, ["it's", "x", "x", "x"]),
    ],
)
def test_each_check_type_detects_violations(spark, check, failures, offenders):
    tables = {
        "child": spark.sql(
            r"VALUES 'a', 'it\'s', '', 'x', 'x', 'x', NULL, NULL AS t(code)"
        ),
        "parent": spark.sql("VALUES 'a', 'a', '', 'unused', NULL AS t(code)"),
    }
    assert run_checks([check], tables.get).first().failures == failures
    assert sorted(
        (row.code for row in check.offending_records(tables.get).collect()), key=str
    ) == (offenders)
    assert run_checks([check], lambda name: tables[name].filter("false")).first().passed


def test_report_exposes_failed_checks_and_offending_records(
    messy_audit, expected_failures
):
    report = QualityReport(messy_audit, accounting.ASSERTIONS)
    assert set(report.failures) == set(accounting.ASSERTIONS) - {accounting.CODE_COUNT}
    for check, failure_count in report.failures.items():
        assert (
            report.offending_records(check).count()
            == failure_count
            == expected_failures[check]
        )
    with pytest.raises(ChecksFailed, match="4 of 5 checks failed"):
        report.raise_if_failed()
    assert QualityReport(messy_audit, [accounting.CODE_COUNT]).passed


def test_strict_report_writes_offending_records_before_raising(spark, tmp_path):
    builder = ShipmentDataBuilder()
    builder.scan("A")
    builder.edi("A", fees=[("PEAK", "3.00")])
    folder = builder.write(tmp_path)
    failures = Results(spark, tmp_path / "failures")
    with pytest.raises(ChecksFailed, match="2 of 164"):
        QUERIES["quality_report"](
            spark, folder, records_folder=failures.location, strict=True
        )
    unknown_rule = failures["accessorial_tariff.authorization_rule.accepted_values"]
    unknown_fee = failures["clean_fee_lines.accessorial_code.relationships"]
    assert set(index_by_key(unknown_rule.read(), "accessorial_code")) == {"WAITING"}
    assert set(index_by_key(unknown_fee.read(), "accessorial_code")) == {"PEAK"}


def test_code_count_check_detects_mismatched_anomaly_count(spark):
    audit_df = spark.sql("""
        VALUES ('right', 'A | B', 2), ('none', '', 0), ('null', NULL, 0), ('bar', 'A|B', 1),
               ('low', 'A | B', 1), ('high', '', 1)
        AS t(tracking_id, anomaly_codes, anomaly_count)
    """)
    actual = to_records(accounting.find_code_count_mismatches(audit_df))
    assert {row["tracking_id"]: row["codes_in_string"] for row in actual} == {
        "low": 2,
        "high": 0,
    }
