"""Test per-parcel audit results against values calculated by hand."""

from decimal import Decimal

import pytest

from parcelproof import Audit, Settings
from parcelproof.sources.folders import materialize
from tests.support.compare import index_by_key, to_records, format_values
from tests.support.shipper import ShipmentDataBuilder

HOME_FEE = ("RESIDENTIAL", "5.00")
FIX_FEE = ("ADDRESS_CORRECTION", "18.00")
AIR_SCAN = {"service_level": "NEXT_DAY_AIR"}
AIR_BILL = {"base": "34.80", "fuel": "5.22"}
NO_FUEL_WEEK = {"scan_timestamp": "2026-01-02 08:00"}

# Each case is (scan overrides, invoice overrides, triggered gate numbers, expected values).
# Expected values are the priority prefix, parcel recovery, findings' recovery and total variance.
CASES = {
    "correct": ({}, {}, "", "NONE 0.00 0.00 0.00"),
    "weight_at_tolerance": ({}, {"billed_weight": "7.02"}, "", "NONE 0.00 0.00 0.00"),
    "weight_over_tolerance": ({}, {"billed_weight": "7.03"}, "1", "P4 0.00 0.00 0.00"),
    "weight_in_dearer_tier": (
        {},
        {"billed_weight": "10", "base": "12.80", "fuel": "1.92"},
        "12",
        "P3 1.38 1.38 1.38",
    ),
    "base_at_tolerance": ({}, {"base": "11.65"}, "", "NONE 0.05 0.00 0.05"),
    "base_over_tolerance": ({}, {"base": "11.66"}, "2", "P3 0.06 0.06 0.06"),
    "fuel_only": ({}, {"fuel": "2.74"}, "", "NONE 1.00 0.00 1.00"),
    "undercharged": ({}, {"base": "10.60", "fuel": "1.59"}, "", "NONE 0.00 0.00 -1.15"),
    "home_fee_at_business": ({}, {"fees": [HOME_FEE]}, "3", "P3 5.00 5.00 5.00"),
    "dear_home_fee_at_home": (
        {"dest_address_type": "RESIDENTIAL"},
        {"fees": [("RESIDENTIAL", "9.00")]},
        "",
        "NONE 0.00 0.00 0.00",
    ),
    "home_fee_reversed": (
        {},
        {"fees": [HOME_FEE, ("RESIDENTIAL", "-5.00")]},
        "3",
        "P4 0.00 0.00 0.00",
    ),
    "valid_address_corrected": ({}, {"fees": [FIX_FEE]}, "3", "P2 18.00 18.00 18.00"),
    "unchecked_address_corrected": (
        {"dest_address_cass_validated": None},
        {"fees": [FIX_FEE]},
        "",
        "NONE 0.00 0.00 0.00",
    ),
    "three_kinds_of_fee": (
        {},
        {"fees": [HOME_FEE, FIX_FEE, ("PEAK", "3.50")]},
        "333",
        "P1 26.50 26.50 26.50",
    ),
    "fee_always_allowed": (
        {},
        {"fees": [("REMOTE_AREA", "4")]},
        "",
        "NONE 0.00 0.00 0.00",
    ),
    "fee_of_unknown_rule": (
        {},
        {"fees": [("WAITING", "9.99")]},
        "3",
        "P3 9.99 9.99 9.99",
    ),
    "worth_the_weekly_batch": (
        {},
        {"fees": [("PEAK", "10")]},
        "3",
        "P2 10.00 10.00 10.00",
    ),
    "worth_filing_at_once": (
        {},
        {"fees": [("PEAK", "25")]},
        "3",
        "P1 25.00 25.00 25.00",
    ),
    "rebilled": ({}, {}, "4", "P2 13.34 13.34 13.34"),
    "repeated_on_one_invoice": ({}, {}, "", "NONE 13.34 0.00 13.34"),
    "credited": ({}, {}, "4", "P4 -2.00 -2.00 -2.00"),
    "late_by_the_grace": (
        AIR_SCAN,
        AIR_BILL | {"delivery_timestamp": "2026-01-06 11:15"},
        "",
        "NONE 0.00 0.00 0.00",
    ),
    "late_by_a_microsecond_more": (
        AIR_SCAN,
        AIR_BILL | {"delivery_timestamp": "2026-01-06 11:15:00.000001"},
        "5",
        "P1 40.02 40.02 0.00",
    ),
    "late_and_overcharged": (
        AIR_SCAN,
        {"base": "37.30", "fuel": "5.60", "delivery_timestamp": "2026-01-06 12:00:18"},
        "25",
        "P1 42.90 42.90 2.88",
    ),
    "late_by_ground": (
        {},
        {"delivery_timestamp": "2026-01-10 16:00"},
        "",
        "NONE 0.00 0.00 0.00",
    ),
    "unbilled": ({}, None, "", "REVIEW 0.00 0.00 -13.34"),
    "unknown_lane": ({"dest_zip": "99901"}, {}, "", "REVIEW 0.00 0.00 13.34"),
    "no_fuel_week": (NO_FUEL_WEEK, {}, "", "NONE 0.00 0.00 1.74"),
    "no_fuel_week_overcharged": (
        NO_FUEL_WEEK,
        {"base": "14.10", "fuel": "2.12"},
        "2",
        "P3 2.50 2.50 4.62",
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    builder = ShipmentDataBuilder()
    for name, (scan_overrides, invoice_overrides, _, _) in CASES.items():
        builder.scan(name, **scan_overrides)
        if invoice_overrides is not None:
            builder.edi(name, **invoice_overrides)
    builder.portal("rebilled")
    builder.edi("repeated_on_one_invoice")
    builder.portal("credited", base="-2.00", fuel="0")
    # DST starts in New York on 2026-03-08, when clocks skip from 02:00 to 03:00.
    builder.scan(
        "clock_change", **AIR_SCAN, dock_departure_timestamp="2026-03-07 02:30"
    )
    builder.edi("clock_change", delivery_timestamp="2026-03-08 04:30")
    builder.edi("never_scanned")
    return builder.write(tmp_path_factory.mktemp("verdicts"))


@pytest.fixture(scope="module")
def audit(spark, folder):
    audit = Audit.of(spark, folder)
    return audit.using(shipment_audit=materialize(audit.shipment_audit))


@pytest.fixture(scope="module")
def parcels(audit):
    return {key.lower(): row for key, row in index_by_key(audit.shipment_audit).items()}


@pytest.fixture(scope="module")
def findings(audit):
    return to_records(audit.dispute_findings)


@pytest.mark.parametrize("name", CASES)
def test_audited_parcel_has_expected_values(name, parcels, findings):
    _, _, expected_gates, expected = CASES[name]
    parcel = parcels[name]
    parcel_findings = [
        finding for finding in findings if finding["tracking_id"] == name.upper()
    ]
    parcel["claimed"] = sum(
        (finding["recoverable_usd"] for finding in parcel_findings), Decimal("0.00")
    )
    parcel["priority"] = parcel["dispute_priority"].split("_")[0]
    assert (
        "".join(sorted(str(finding["gate_number"]) for finding in parcel_findings))
        == expected_gates
    )
    assert parcel["anomaly_count"] == len(expected_gates)
    assert (
        format_values(
            parcel, "priority total_recoverable_usd claimed total_variance_usd"
        )
        == expected
    )


def test_assigns_audit_statuses(parcels):
    assert parcels["correct"]["audit_status"] == "CLEAN"
    assert parcels["rebilled"]["audit_status"] == "ANOMALY_DETECTED"
    assert parcels["unbilled"]["audit_status"] == "AWAITING_INVOICE"
    assert parcels["unknown_lane"]["audit_status"] == "UNRATEABLE_NO_TARIFF_MATCH"
    assert "never_scanned" not in parcels


def test_anomaly_codes_are_ordered_by_gate_number(parcels):
    assert parcels["correct"]["anomaly_codes"] == ""
    codes = parcels["weight_in_dearer_tier"]["anomaly_codes"]
    assert codes == "WEIGHT_INFLATION | BASE_RATE_OVERCHARGE"


def test_fuel_overcharge_is_flagged_without_anomaly_code(parcels):
    assert (
        format_values(
            parcels["fuel_only"], "is_fuel_surcharge_overcharge anomaly_count"
        )
        == "True 0"
    )


def test_hours_late_round_half_up_and_ignore_daylight_saving(parcels):
    assert (
        format_values(parcels["late_and_overcharged"], "delivery_variance_hours")
        == "1.01"
    )
    columns = "guaranteed_delivery_timestamp delivery_variance_hours"
    assert format_values(parcels["clock_change"], columns) == "2026-03-08 02:30:00 2.00"


def test_tolerances_affect_flags_and_sla_grace_period_affects_recovery(spark, folder):
    settings = Settings(base_rate_variance_tolerance_usd=0.06, sla_grace_minutes=14.5)
    parcels = index_by_key(Audit.of(spark, folder, settings).shipment_audit)
    columns = "audit_status total_recoverable_usd"
    assert format_values(parcels["BASE_OVER_TOLERANCE"], columns) == "CLEAN 0.06"
    assert (
        format_values(parcels["LATE_BY_THE_GRACE"], columns) == "ANOMALY_DETECTED 40.02"
    )
    assert (
        format_values(parcels["WEIGHT_OVER_TOLERANCE"], columns)
        == "ANOMALY_DETECTED 0.00"
    )
