"""Test that every query with reference SQL exactly matches the DuckDB result."""

import pytest

from parcelproof.operators.joins import DIMENSION_BROADCAST_BYTES
from parcelproof.operators.skew import HOT_KEY_ROWS
from parcelproof.plain_sql import load_statements
from parcelproof.queries import QUERIES
from parcelproof.session import session_conf
from tests.support.compare import assert_same_rows, run_reference_sql, run_concurrently

QUERIES_WITH_SQL = [name for name in QUERIES if name in load_statements()]


def run_selected(request, spark, folder):
    """Concurrently run the queries for the selected tests that use the calling fixture."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return run_concurrently(
        lambda name: QUERIES[name](spark, str(folder)).toArrow(), query_names
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, data_dir):
    return run_selected(request, spark, data_dir / "sf0.001")


@pytest.fixture(scope="module")
def on_messy(request, spark, messy):
    with session_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "10"}
    ):
        return run_selected(request, spark, messy)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(name, on_sample, data_dir):
    assert_same_rows(
        on_sample[name].result(), run_reference_sql(data_dir / "sf0.001", name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_messy_data_with_skew_handling(name, on_messy, messy):
    expected = run_reference_sql(messy, name)
    assert expected.num_rows > 0
    assert_same_rows(on_messy[name].result(), expected)


def test_pricing_skips_broadcast_for_large_contract(spark, messy, as_if_large):
    with session_conf(spark, {DIMENSION_BROADCAST_BYTES: "0"}):
        priced_df = QUERIES["priced_parcels"](spark, messy)
        assert_same_rows(priced_df, run_reference_sql(messy, "priced_parcels"))
    assert "Broadcast" not in priced_df._jdf.queryExecution().executedPlan().toString()
