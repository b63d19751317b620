"""Tests for batch merges, revision upserts, the claim ledger, amendments, and audit history."""

from itertools import groupby

import pytest

from parcelproof import Audit
from parcelproof.functions import flag
from parcelproof.plain_sql import build_standalone_sql
from parcelproof.plans import amendments, history, incremental
from parcelproof.plans.results import DuplicateKeyError, Results
from parcelproof.queries import QUERIES
from parcelproof.sources.schemas import EVENT_TIME_COLUMNS, RAW_TABLES, SchemaError
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    run_reference_sql,
    connect_duckdb,
    format_values,
)
from tests.support.shipper import ShipmentDataBuilder, make_rows
from tests.support.tables import arrow_table


@pytest.fixture
def results(spark, tmp_path):
    return Results(spark, tmp_path / "results")


def audit_before(input_dir, cutoff) -> dict:
    connection = connect_duckdb(input_dir)
    for table, column in EVENT_TIME_COLUMNS.items():
        relation = connection.read_parquet(f"{input_dir}/{table}.parquet")
        relation.filter(f"{column} < '{cutoff}'").create_view(table)
    return index_by_key(
        connection.sql(build_standalone_sql("shipment_audit")).to_arrow_table()
    )


def test_incremental_merge_matches_full_audit(messy, messy_audit, results, as_if_large):
    cutoff = history.QUARTER_STARTS[2]
    table = results["shipment_audit"]
    inputs = messy_audit.inputs
    table.replace(Audit(history.inputs_as_of(inputs, cutoff)).shipment_audit)
    batch = [
        inputs[t].filter(f"NOT {flag(history.known_before(t, cutoff))}")
        for t in RAW_TABLES
    ]
    for _ in range(2):
        incremental.reaudit_batch(table, Audit(inputs), batch)
        assert_same_rows(table.read(), messy_audit.shipment_audit)

    old = audit_before(messy, cutoff)
    new = index_by_key(run_reference_sql(messy, "shipment_audit"))
    expected = dict.fromkeys(old, "DELETED") | dict.fromkeys(new, "INSERTED")
    for key in old.keys() & new.keys():
        expected[key] = "UNCHANGED" if old[key] == new[key] else "UPDATED"
    changes = index_by_key(incremental.audit_changes(table.read(1), table.read()))
    assert {key: row["change_type"] for key, row in changes.items()} == expected
    assert len(set(expected.values())) == 4


def test_status_history_matches_point_in_time_audits(spark, messy, as_if_large):
    cutoffs = history.QUARTER_STARTS
    snapshots = [audit_before(messy, cutoff) for cutoff in cutoffs]
    expected = []
    for tracking_id in set().union(*snapshots):
        rows = [snapshot.get(tracking_id) for snapshot in snapshots]
        states = [
            row and (row["audit_status"], row["total_recoverable_usd"]) for row in rows
        ]
        for state, indices in groupby(range(len(cutoffs)), states.__getitem__):
            indices = list(indices)
            if state:
                expected.append(
                    (
                        tracking_id,
                        cutoffs[indices[0]],
                        [*cutoffs, None][indices[-1] + 1],
                        *state,
                    )
                )
    actual = QUERIES["audit_status_history"](spark, messy).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_upsert_replaces_line_only_with_higher_revision(spark, results):
    table = results["current_invoice_lines"]
    first_batch = "('EDI', '1', 10, 1), ('EDI', '1', 10, 1), ('PORTAL', '1', NULL, 1)"
    second_batch = "('EDI', '1', 8, 3), ('EDI', '1', 9, 2), ('PORTAL', '1', 5, 1), ('EDI', '2', 7, 1)"
    columns = "source_channel, invoice_line_id, total, revision"
    for batch in (first_batch, second_batch, first_batch):
        incremental.upsert_revisions(
            table, spark.sql(f"VALUES {batch} AS t({columns})")
        )
    stored_rows = sorted(map(tuple, table.read().collect()))
    assert stored_rows == [
        ("EDI", "1", 8, 3),
        ("EDI", "2", 7, 1),
        ("PORTAL", "1", None, 1),
    ]


def test_ledger_tracks_claim_states_across_runs(spark, results):
    ledger = results["claim_ledger"]

    def merge_claims(run_number, **claims):
        values_sql = ", ".join(
            f"('{claim_id}', {amount})" for claim_id, amount in claims.items()
        )
        findings_df = spark.sql(f"""
            SELECT id AS anomaly_id, id AS tracking_id, 'CODE' AS anomaly_code,
                   CAST(usd AS DECIMAL(18, 2)) AS recoverable_usd
            FROM VALUES {values_sql} AS t(id, usd)
        """)
        incremental.merge_into_ledger(ledger, findings_df, run_number)
        entries = index_by_key(ledger.read())
        return {
            key: format_values(row, "claim_state change_usd")
            for key, row in entries.items()
        }

    merge_claims(1, same=0, raised=5, gone=3, back=2)
    second_run = merge_claims(2, same=0, raised=7, fresh=1)
    assert second_run == {
        "same": "STANDING 0.00",
        "raised": "REVISED 2.00",
        "gone": "WITHDRAWN -3.00",
        "back": "WITHDRAWN -2.00",
        "fresh": "NEW 1.00",
    }
    assert merge_claims(2, same=0, raised=7, fresh=1) == second_run
    third_run_updates = {
        "raised": "STANDING 0.00",
        "fresh": "STANDING 0.00",
        "back": "NEW 4.00",
    }
    assert (
        merge_claims(3, same=0, raised=7, fresh=1, back=4)
        == second_run | third_run_updates
    )


def test_rate_amendment_affects_only_matching_parcels(spark, tmp_path, results):
    shipper = ShipmentDataBuilder()
    for tracking_id, weight in {
        "BILLED": 5,
        "UNBILLED": 5,
        "HEAVIER": 9,
        "HUGE": 200,
    }.items():
        shipper.scan(tracking_id, actual_scale_weight=weight)
        if tracking_id != "UNBILLED":
            shipper.edi(tracking_id)
    audit = Audit.of(spark, shipper.write(tmp_path))
    rate_card = results["rate_card"]
    rate_card.replace(audit.inputs["rate_card"])

    def make_rates(*tiers):
        rows = [
            ("UPS", "GROUND", 2, *tier, "2026-01-01", "2026-12-31") for tier in tiers
        ]
        return spark.createDataFrame(
            arrow_table("rate_card", make_rows("rate_card", *rows)),
            rate_card.read().schema,
        )

    with pytest.raises(DuplicateKeyError):
        amendments.amend_rate_card(rate_card, make_rates((7, 7, "1"), (7, 8, "2")))
    with pytest.raises(SchemaError):
        amendments.amend_rate_card(rate_card, make_rates((None, 7, "1")))
    old_df, new_df = amendments.amend_rate_card(
        rate_card, make_rates((7, 7, "10.60"), (151, 300, "11.60"))
    )
    assert_same_rows(rate_card.read(1), audit.inputs["rate_card"])
    assert new_df.count() == old_df.count() + 1

    affected_parcels = index_by_key(
        amendments.rate_change_effects(audit, old_df, new_df)
    )
    columns = "new_audit_status recovery_change_usd"
    assert {
        key: format_values(row, columns) for key, row in affected_parcels.items()
    } == {
        "BILLED": "ANOMALY_DETECTED 1.15",
        "UNBILLED": "AWAITING_INVOICE 0.00",
        "HUGE": "CLEAN 0.00",
    }


def test_detects_all_changes_when_comparing_only_merged_keys(spark, as_if_large):
    def make_snapshot(**notes):
        values_sql = ", ".join(
            f"('{key}', 'CLEAN', 0, {note})" for key, note in notes.items()
        )
        columns = "tracking_id, audit_status, total_recoverable_usd, note"
        return spark.sql(f"VALUES {values_sql} AS t({columns})")

    before_df = make_snapshot(untouched="1", same="NULL", filled="NULL", gone="1")
    after_df = make_snapshot(untouched="1", same="NULL", filled="2", fresh="1")
    merged_keys_df = spark.sql(
        "VALUES 'same', 'filled', 'filled', 'gone', 'fresh' AS t(tracking_id)"
    )
    changes = index_by_key(
        incremental.audit_changes(before_df, after_df, merged_keys_df)
    )
    assert {key: row["change_type"] for key, row in changes.items()} == {
        "untouched": "UNCHANGED",
        "same": "UNCHANGED",
        "filled": "UPDATED",
        "gone": "DELETED",
        "fresh": "INSERTED",
    }
