"""Boundary tests for scan cleaning, weight calculation and pricing."""

import pytest

from parcelproof import Audit
from tests.support.compare import index_by_key, format_values
from tests.support.shipper import ShipmentDataBuilder


def make_measurements(length, width="1", height="1", weight="0.5"):
    return {
        "package_length_in": length,
        "package_width_in": width,
        "package_height_in": height,
        "actual_scale_weight": weight,
    }


def scanned_on(scan_date, **overrides):
    return {"scan_timestamp": f"{scan_date} 23:59:59.999999", **overrides}


WEIGHT_COLUMNS = "dim_weight_lbs rating_weight_lbs billable_weight_basis"
RATE_COLUMNS = "weight_tier_min_lbs contract_base_rate_usd"
FUEL_COLUMNS = "fuel_surcharge_pct expected_fuel_surcharge_usd"

# Each case is (overrides for the default scan, columns to check, expected values).
CASES = {
    "standard": (
        {},
        f"zone {WEIGHT_COLUMNS} {RATE_COLUMNS} {FUEL_COLUMNS}",
        "2 6.02 7 DIMENSIONAL 7 11.60 0.15000 1.74",
    ),
    "rounded_before_the_ceiling": (
        make_measurements("166.5"),
        WEIGHT_COLUMNS,
        "1.00 1 DIMENSIONAL",
    ),
    "half_rounds_up": (
        make_measurements("166.83"),
        WEIGHT_COLUMNS,
        "1.01 2 DIMENSIONAL",
    ),
    "equal_weights": (
        make_measurements("166", weight="1"),
        WEIGHT_COLUMNS,
        "1.00 1 ACTUAL_SCALE",
    ),
    "no_dimension": (make_measurements(None), WEIGHT_COLUMNS, "None 1 ACTUAL_SCALE"),
    "no_scale_weight": (
        make_measurements("332", weight=None),
        WEIGHT_COLUMNS,
        "2.00 2 ACTUAL_SCALE",
    ),
    "volume_of_unrounded_sides": (
        make_measurements("10.004", "10.004", "10.005"),
        "package_length_in package_height_in package_volume_cuin",
        "10.00 10.01 1001.30",
    ),
    "top_of_tier": (make_measurements("1", weight="20"), RATE_COLUMNS, "11 16.80"),
    "bottom_of_tier": (
        make_measurements("1", weight="20.005"),
        RATE_COLUMNS,
        "21 20.80",
    ),
    "above_all_tiers": (
        make_measurements("1", weight="151"),
        f"{RATE_COLUMNS} has_rate_card_match",
        "None None False",
    ),
    "last_day_of_fuel_week": (scanned_on("2026-01-11"), FUEL_COLUMNS, "0.15000 1.74"),
    "first_day_of_fuel_week": (scanned_on("2026-01-12"), FUEL_COLUMNS, "0.20000 2.32"),
    "after_last_fuel_week": (
        scanned_on("2026-01-19"),
        f"{FUEL_COLUMNS} has_fuel_index_match",
        "None None False",
    ),
    "last_day_of_contract": (
        scanned_on("2026-12-31"),
        f"contract_id {RATE_COLUMNS}",
        "C-2026 7 11.60",
    ),
    "contract_lapsed": (
        scanned_on("2027-01-01"),
        f"contract_id {WEIGHT_COLUMNS}",
        "None None 5 ACTUAL_SCALE",
    ),
    "amended": (
        scanned_on("2026-07-31"),
        f"contract_id rating_weight_lbs {RATE_COLUMNS}",
        "JULY 10 9 8.00",
    ),
    "after_amendment": (
        scanned_on("2026-08-01"),
        f"contract_id {RATE_COLUMNS}",
        "C-2026 7 11.60",
    ),
    "null_carrier": ({"carrier_code": None}, "carrier_code zone", "UPS 2"),
    "blank_carrier": ({"carrier_code": "  "}, "carrier_code zone", " None"),
    "untidy": (
        {
            "service_level": " ground ",
            "dest_zip": " 01001-2345",
            "origin_warehouse": "peña",
        },
        "service_level dest_zip3 origin_warehouse zone",
        "GROUND 010 PEÑA 2",
    ),
}


@pytest.fixture(scope="module")
def parcels(spark, tmp_path_factory):
    builder = ShipmentDataBuilder()
    july_range = ("2026-07-01", "2026-07-31")
    builder.agree("contract_terms", ("UPS", "JULY", 100, *july_range))
    builder.agree("rate_card", ("UPS", "GROUND", 2, 1, 20, "7.00", *july_range))
    builder.agree("rate_card", ("UPS", "GROUND", 2, 9, 12, "8.00", *july_range))
    for name, (scan_overrides, _, _) in CASES.items():
        builder.scan(name, **scan_overrides)
    for raw_tracking_id in ("twice 1", " TWICE1 "):
        builder.scan(raw_tracking_id, package_id="P", dest_zip=None)
    builder.scan("twice1\t")
    builder.scan("reweighed")
    builder.scan("reweighed", expected_cost="1")
    builder.scan(None)
    audit = Audit.of(spark, builder.write(tmp_path_factory.mktemp("pricing")))
    return index_by_key(audit.contract.price(audit.parcels))


@pytest.mark.parametrize("name", CASES)
def test_priced_parcel_has_expected_values(name, parcels):
    _, columns, expected = CASES[name]
    assert format_values(parcels[name.upper()], columns) == expected


def test_deduplicates_identical_scans_and_drops_conflicting_scans(parcels):
    assert set(parcels) - {name.upper() for name in CASES} == {"TWICE1", "TWICE1\t"}
