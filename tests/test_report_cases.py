"""Test reports against values calculated by hand from the synthetic shipper contract."""

import pytest

from parcelproof.queries import QUERIES
from tests.support.compare import index_by_key, format_values
from tests.support.shipper import ShipmentDataBuilder


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, builder, key="tracking_id": index_by_key(
        QUERIES[name](spark, builder.write(tmp_path)), key
    )


def test_billed_attribute_without_rate_card_match_does_not_mask_later_effects(report):
    builder = ShipmentDataBuilder()
    invoice_overrides = {
        "ALL_ON_CARD": {"billed_weight": "8", "zone_billed": 5},
        "WEIGHT_OFF_CARD": {"billed_weight": "999", "zone_billed": 5},
        "ZONE_OFF_CARD": {"zone_billed": 99, "service_level_billed": "SECOND_DAY_AIR"},
    }
    for tracking_id, overrides in invoice_overrides.items():
        builder.scan(tracking_id)
        builder.edi(tracking_id, base="25.00", **overrides)
    breakdown = report("overcharge_breakdown", builder)
    effect_columns = (
        "weight_effect_usd zone_effect_usd service_effect_usd price_effect_usd"
    )
    assert (
        format_values(breakdown["ALL_ON_CARD"], effect_columns) == "0.40 5.10 0.00 7.90"
    )
    assert (
        format_values(breakdown["WEIGHT_OFF_CARD"], effect_columns)
        == "0.00 4.80 0.00 8.60"
    )
    assert (
        format_values(breakdown["ZONE_OFF_CARD"], effect_columns)
        == "0.00 0.00 11.60 1.80"
    )


def test_invalid_zip_is_reported_without_proposed_zone(report):
    builder = ShipmentDataBuilder()
    for i, zip_code in enumerate(["94107", "94110", "n/a", "", "00", "Z9Q11"]):
        builder.scan(f"P{i}", dest_zip=zip_code)
        builder.edi(f"P{i}", zone_billed=8)
    columns = "is_bad_address parcel_count proposed_zone agreeing_count"
    lanes = report("missing_lanes", builder, "dest_zip3")
    assert format_values(lanes.pop("941"), columns) == "False 2 8 2"
    assert set(lanes) == {"n/a", "", "00", "Z9Q"}
    assert {format_values(lane, columns) for lane in lanes.values()} == {
        "True 1 None 0"
    }


def test_claim_settlements_include_only_findings_and_deduplicate_credits(report):
    builder = ShipmentDataBuilder()
    credit = {"base": "-2.10", "fuel": "0", "invoice_date": "2026-02-02"}
    for tracking_id, invoice, record_ids in (
        ("SENT_TWICE", "LATER", ["X", "X"]),
        ("SENT_TWICE_ON_ONE_INVOICE", "INV", ["Y", "Y"]),
        ("CREDITED_TWICE", "LATER", ["Z1", "Z2"]),
        ("NOT_CREDITED", "LATER", []),
    ):
        builder.scan(tracking_id)
        builder.edi(tracking_id, base="15.80")
        for record_id in record_ids:
            builder.edi(tracking_id, invoice=invoice, edi_record_id=record_id, **credit)
    builder.scan("FUEL_ONLY")
    builder.edi("FUEL_ONLY", fuel="4.74", billed_weight="20")
    builder.scan("FUEL_AND_FEE")
    builder.edi("FUEL_AND_FEE", fuel="4.74", fees=[("RESIDENTIAL", "5.00")])

    columns = "overcharged_usd credited_usd open_usd settlement"
    assert {
        k: format_values(row, columns)
        for k, row in report("claim_settlements", builder).items()
    } == {
        "SENT_TWICE": "4.20 2.10 2.10 PARTLY_CREDITED",
        "SENT_TWICE_ON_ONE_INVOICE": "4.20 2.10 2.10 PARTLY_CREDITED",
        "CREDITED_TWICE": "4.20 4.20 0.00 SETTLED",
        "NOT_CREDITED": "4.20 0.00 4.20 OPEN",
        "FUEL_AND_FEE": "5.00 0.00 5.00 OPEN",
    }
