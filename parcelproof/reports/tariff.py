"""Reports on contract pricing coverage and parcel costs under alternative pricing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from parcelproof.audit.contract import RATE_KEYS
from parcelproof.audit.relations import Audit
from parcelproof.functions import derive, literal, money, project, sum_money, summarize

RENEWAL_DATE = date(2027, 1, 1)

COVERAGE_GAPS = {
    "NO_CONTRACT": "dim_divisor IS NULL",
    "NO_ZONE": "zone IS NULL",
    "NO_SERVICE": "guaranteed_transit_hours IS NULL",
    "NO_WEIGHT": "rating_weight_lbs IS NULL",
    "NO_RATE": "NOT has_rate_card_match",
    "NO_FUEL_WEEK": "NOT has_fuel_index_match",
}


def ambiguous_contract_matches(audit: Audit) -> DataFrame:
    """Return one row per parcel and contract table where multiple overlapping rows match."""

    def summary_expr(table: str, start: str) -> str:
        return (
            f"struct({literal(table)} AS table_name, BIGINT(size(matches)) AS match_count, "
            f"array_min(matches.{start}) AS earliest_start_date, best.{start} AS chosen_start_date)"
        )

    contract = audit.contract
    parcels = contract.add_zone(contract.add_billable_weight(audit.parcels))
    lookups = {
        "contract_terms": (contract.match_terms, "effective_date"),
        "rate_card": (contract.match_rates, "effective_date"),
        "fuel_index": (contract.match_fuel_weeks, "week_start_date"),
    }
    for table, (match_fn, start_col) in lookups.items():
        parcels = match_fn(
            parcels, "scan_date", **{table: summary_expr(table, start_col)}
        )
    matched = parcels.selectExpr("tracking_id", f"inline(array({', '.join(lookups)}))")
    return matched.filter("match_count > 1")


def tariff_coverage_gaps(audit: Audit) -> DataFrame:
    """Summarize parcel counts and billed amounts by coverage gap, carrier and service."""
    priced = audit.contract.add_commitment(audit.contract.price(audit.parcels))
    gaps = ", ".join(
        f"IF({cond}, {literal(gap)}, NULL)" for gap, cond in COVERAGE_GAPS.items()
    )
    by_gap = derive(audit.with_primary_charge(priced), gap=f"explode(array({gaps}))")
    return summarize(
        by_gap.filter("gap IS NOT NULL"),
        ["gap", "carrier_code", "service_level"],
        parcel_count="count(*)",
        billed_usd=sum_money("billed_total_all_lines_usd"),
        first_scan_date="min(scan_date)",
        last_scan_date="max(scan_date)",
    )


def missing_lanes(audit: Audit) -> DataFrame:
    """Return lanes used under a contract but not in its zone matrix, with the most billed zone.

    That zone is carrier-reported, so it is only a proposal and should not be used for auditing.
    A ZIP prefix that is not three digits indicates an invalid address, so no zone is proposed.
    """
    lane_keys = ["carrier_code", "origin_zip3", "dest_zip3"]
    rated = audit.contract.add_zone(audit.contract.add_billable_weight(audit.parcels))
    unzoned = rated.filter("dim_divisor IS NOT NULL AND zone IS NULL").dropna(
        subset=lane_keys
    )
    is_valid_zip3 = r"RLIKE r'^[0-9]{3}\z'"
    billed = derive(
        audit.with_primary_charge(unzoned, "zone_billed"),
        is_bad_address=f"NOT (origin_zip3 {is_valid_zip3} AND dest_zip3 {is_valid_zip3})",
        vote="IF(is_bad_address, NULL, zone_billed)",
    )
    by_zone = summarize(
        billed,
        [*lane_keys, "is_bad_address", "vote"],
        parcels="count(*)",
        votes="count(vote)",
        billed=sum_money("billed_total_all_lines_usd"),
    )
    return summarize(
        by_zone,
        [*lane_keys, "is_bad_address"],
        parcel_count="sum(parcels)",
        billed_usd=sum_money("billed"),
        proposed_zone="min_by(vote, struct(-votes, vote))",
        agreeing_count="max(votes)",
    )


def renewal_repricing(audit: Audit, renewal_date: date = RENEWAL_DATE) -> DataFrame:
    """Reprice shipped parcels using the divisor and rates in effect on ``renewal_date``."""
    contract = audit.contract
    as_of_date = literal(renewal_date)
    shipped = project(
        contract.price_base(audit.parcels).filter("has_rate_card_match"),
        *audit.parcels.columns,
        "zone",
        current_weight_lbs="rating_weight_lbs",
        current_rate_usd="contract_base_rate_usd",
    )
    totals = summarize(
        contract.add_base_rate(
            contract.add_billable_weight(shipped, as_of_date), as_of_date
        ),
        RATE_KEYS,
        parcel_count="count(*)",
        compared_count="count_if(has_rate_card_match)",
        heavier_count="count_if(has_rate_card_match AND rating_weight_lbs > current_weight_lbs)",
        current_base_usd=sum_money("current_rate_usd", where="has_rate_card_match"),
        renewal_base_usd=sum_money("contract_base_rate_usd"),
    )
    return derive(totals, increase_usd=money("renewal_base_usd - current_base_usd"))


def legacy_cost_comparison(audit: Audit) -> DataFrame:
    """Compare the warehouse system's cost estimate with the contract base rate plus fuel."""
    compared = derive(
        audit.contract.price(audit.parcels),
        contract_cost="contract_base_rate_usd + expected_fuel_surcharge_usd",
        error="legacy_expected_cost_usd - contract_cost",
    )
    return summarize(
        compared.filter("error IS NOT NULL"),
        ["carrier_code", "service_level", "billable_weight_basis"],
        parcel_count="count(*)",
        underestimated_count="count_if(error < 0)",
        legacy_usd=sum_money("legacy_expected_cost_usd"),
        contract_usd=sum_money("contract_cost"),
        abs_error_usd=sum_money("abs(error)"),
        max_abs_error_usd=money("max(abs(error))"),
    )
