"""Tests for the models: holdout accuracy, label leakage, and edge-case inputs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from parcelproof import Audit
from parcelproof.models import fair_rates, lateness, overcharges
from parcelproof.queries import QUERIES
from parcelproof.sources.schemas import EDI_INVOICES, SCANS
from tests.support.compare import (
    index_by_key,
    run_reference_sql,
    to_records,
    run_concurrently,
)
from tests.support.shipper import ShipmentDataBuilder, price

MODELS = ("late_delivery_model", "overcharge_risk_model", "unrateable_rate_model")


def score_all(spark, input_dir):
    futures = run_concurrently(
        lambda name: index_by_key(QUERIES[name](spark, str(input_dir))), MODELS
    )
    return [futures[name].result() for name in MODELS]


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return score_all(spark, data_dir / "sf0.01")


def area_under_roc(rows, label_col, score_col) -> float:
    positives = np.array(
        [row[score_col] for row in rows.values() if row[label_col] is True]
    )[:, None]
    negatives = np.array(
        [row[score_col] for row in rows.values() if row[label_col] is False]
    )
    assert positives.size + negatives.size >= 2000
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_holdout_accuracy(sample):
    late_scores, risk_scores, rates = sample
    assert area_under_roc(late_scores, "is_late", "late_probability") > 0.68
    assert (
        area_under_roc(risk_scores, "is_base_rate_overcharge", "overcharge_probability")
        > 0.72
    )
    relative_errors = [
        abs(row["estimated_base_rate"] / float(row["contract_base_rate_usd"]) - 1)
        for row in rates.values()
        if row["row_set"] == "HOLDOUT"
    ]
    assert len(relative_errors) >= 1000 and np.median(relative_errors) < 0.04


def test_holdout_labels_do_not_leak_into_scores(spark, data_dir, sample):
    inputs = Audit.of(spark, str(data_dir / "sf0.01")).inputs

    def make_perturbed_audit(table, column, condition, value):
        perturbed_df = inputs[table].withColumn(
            column, expr(f"IF({condition}, {value}, {column})")
        )
        return Audit(inputs.replacing({table: perturbed_df}))

    delayed_audit = make_perturbed_audit(
        EDI_INVOICES,
        "delivery_timestamp",
        "DATE(delivery_timestamp) > DATE '2026-09-01'",
        "delivery_timestamp + INTERVAL 9 DAYS",
    )
    same_zip_audit = make_perturbed_audit(
        SCANS, "dest_zip", "DATE(scan_timestamp) >= DATE '2026-07-01'", "origin_zip"
    )
    rezoned_audit = make_perturbed_audit(
        "zone_matrix", "zone", "right(dest_zip3, 1) = '5'", "2"
    )
    cases = [
        (lateness.late_delivery_model, delayed_audit),
        (overcharges.overcharge_risk_model, same_zip_audit),
        (fair_rates.unrateable_rate_model, rezoned_audit),
    ]
    futures = run_concurrently(lambda case: index_by_key(case[0](case[1])), cases)
    for case, before in zip(cases, sample):
        after = futures[case].result()
        label_col, score_col = list(next(iter(before.values())))[-2:]
        common_keys = before.keys() & after.keys()
        assert (
            sum(before[key][label_col] != after[key][label_col] for key in common_keys)
            > 100
        )
        assert all(
            after[key][score_col] == pytest.approx(before[key][score_col], 1e-5)
            for key in common_keys
        )


def test_every_eligible_messy_row_gets_a_finite_score(spark, messy):
    late_scores, risk_scores, rates = score_all(spark, messy)
    parcels = index_by_key(run_reference_sql(messy, "shipment_audit"))
    holdout = {
        key: row
        for key, row in parcels.items()
        if str(row["scan_date"] or "") >= "2026-07"
    }

    assert set(late_scores) == {
        key for key, row in holdout.items() if row["guaranteed_delivery_timestamp"]
    }
    assert all(0 <= row["late_probability"] <= 1 for row in late_scores.values())

    expected = {
        key: ("UNSCANNED", None)
        for key in index_by_key(run_reference_sql(messy, "unscanned_billing"))
    }
    for key, row in holdout.items():
        if row["base_rate_variance_usd"] is not None:
            expected[key] = ("HOLDOUT", row["is_base_rate_overcharge"])
    assert {
        key: tuple(row.values())[1:3] for key, row in risk_scores.items()
    } == expected
    assert all(0 <= row["overcharge_probability"] <= 1 for row in risk_scores.values())

    assert {key: row["row_set"] for key, row in rates.items()} == {
        key: "HOLDOUT" if row["has_rate_card_match"] else "UNRATED"
        for key, row in parcels.items()
        if row["rating_weight_lbs"] is not None
        if not row["has_rate_card_match"] or row["dest_zip"][2] in "05"
    }
    assert all(math.isfinite(row["estimated_base_rate"]) for row in rates.values())


@pytest.mark.parametrize("history", [0, 1], ids=["no history", "one parcel"])
def test_models_handle_insufficient_training_data(spark, tmp_path, history):
    shipper = ShipmentDataBuilder()
    for i in range(history):
        shipper.scan(f"OLD{i}", dest_zip="60601")
        shipper.edi(f"OLD{i}")
    for tracking_id, weight in (("LIGHT", "1"), ("ANVIL", "9000")):
        shipper.scan(
            tracking_id, scan_timestamp="2026-08-01 08:00", actual_scale_weight=weight
        )
        shipper.edi(tracking_id)
    shipper.edi("STRAY", base="900")

    late_scores, risk_scores, rates = score_all(spark, shipper.write(tmp_path))
    assert (
        late_scores["LIGHT"]["late_probability"]
        == late_scores["ANVIL"]["late_probability"]
        > 0
    )
    assert (
        risk_scores["LIGHT"]["overcharge_probability"]
        == risk_scores["STRAY"]["overcharge_probability"]
        > 0
    )
    estimates = [row["estimated_base_rate"] for row in rates.values()]
    assert estimates == (pytest.approx([16.40, 16.40]) if history else [None, None])


def test_fair_rate_extrapolates_beyond_top_weight_tier(spark, tmp_path):
    shipper = ShipmentDataBuilder()
    for weight in range(7, 151):
        shipper.scan(f"RATED{weight}", dest_zip="60601", actual_scale_weight=weight)
    weights = (140, 160, 200, 240, 9_000_000)
    for weight in weights:
        shipper.scan(str(weight), dest_zip="60701", actual_scale_weight=weight)
    rates = index_by_key(
        QUERIES["unrateable_rate_model"](spark, shipper.write(tmp_path))
    )
    estimates = [rates[str(weight)]["estimated_base_rate"] for weight in weights]
    assert estimates[:4] == pytest.approx(
        [float(price("GROUND", 5, w)) for w in weights[:4]], 0.1
    )
    assert (np.diff(estimates) > 0).all() and math.isfinite(estimates[-1])


def test_injected_outlier_invoices_rank_highest(spark, tmp_path):
    shipper = ShipmentDataBuilder()
    for invoice in range(40):
        for line in range(12):
            weight = 2 + (7 * invoice + 5 * line) % 9
            line_fields = {"invoice": f"PLAIN{invoice}", "billed_weight": weight}
            shipper.edi(f"P{invoice}-{line}", base=10 + weight, fuel="2", **line_fields)
    for line in range(12):
        shipper.edi(
            f"H{line}", base="16", fuel="2", invoice="HEAVY", billed_weight="140"
        )
        shipper.portal(f"P{line}-0", base="16", fuel="2", invoice="AGAIN")
    null_fields = {
        "billed_weight": None,
        "base_rate": None,
        "total_billed_amount": None,
    }
    shipper.edi("BLANK", invoice="UNREADABLE", **null_fields)
    shipper.edi("LOOSE", invoice=None)

    scores_df = QUERIES["invoice_outlier_scores"](spark, shipper.write(tmp_path))
    ranked = sorted(to_records(scores_df), key=lambda row: row["outlier_rank"])
    assert [row["outlier_rank"] for row in ranked] == list(range(1, 44))
    top_outliers = {row["invoice_number"]: row["strongest_trait"] for row in ranked[:2]}
    assert top_outliers == {"HEAVY": "weight", "AGAIN": "rebills"}
    missing_features = ("weight_z", "rate_z", "fuel_z", "credits_z", "bad_totals_z")
    assert ranked[-1]["invoice_number"] == "UNREADABLE"
    assert [ranked[-1][feature] for feature in missing_features] == [0] * len(
        missing_features
    )
