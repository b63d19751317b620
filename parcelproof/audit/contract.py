"""Compute each parcel's expected contract charges from warehouse data, never from the invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.functions import derive, money
from parcelproof.operators.joins import dimension_join
from parcelproof.operators.ranges import Range, range_lookup
from parcelproof.sources.inputs import Inputs

RATE_KEYS = ("carrier_code", "service_level", "zone")
WEIGHT_TIER = Range("rating_weight_lbs", "weight_tier_min_lbs", "weight_tier_max_lbs")


def dimensional_weight(volume: str, divisor: str) -> str:
    """Return SQL for dimensional weight to two decimals, or null if the divisor is zero."""
    return f"CAST(try_divide({volume}, {divisor}) AS DECIMAL(14, 2))"


def billable_weight(dim_weight: str) -> str:
    """Return SQL for the greater of scale weight and dimensional weight, ignoring nulls."""
    return f"greatest({dim_weight}, actual_scale_weight_lbs)"


def round_up_weight(weight: str) -> str:
    """Return SQL that rounds a weight up to an integer for rate tier lookups."""
    return f"CAST(ceil({weight}) AS INT)"


class Contract:
    """Contract table lookups for use with ``DataFrame.transform``.

    Each method adds columns without adding or dropping rows; unmatched rows get nulls. If periods
    overlap, the latest start date takes precedence. ``day`` is the as-of date for the lookup.
    """

    def __init__(self, inputs: Inputs):
        self._tables = inputs

    def rate(self, parcels: DataFrame) -> DataFrame:
        """Add the billable weight, the zone and the delivery commitment."""
        return self.add_commitment(self.add_zone(self.add_billable_weight(parcels)))

    def price(self, parcels: DataFrame) -> DataFrame:
        """Add the billable weight, the zone, the base rate and the expected fuel surcharge."""
        return self.add_expected_fuel(self.price_base(parcels))

    def price_base(self, parcels: DataFrame) -> DataFrame:
        """Add the billable weight, the zone and the base rate."""
        return self.add_base_rate(self.add_zone(self.add_billable_weight(parcels)))

    def add_billable_weight(
        self, parcels: DataFrame, day: str = "scan_date"
    ) -> DataFrame:
        """Add the contract in effect on ``day`` and the billable weight under its terms."""
        with_terms = self.match_terms(
            parcels, day, contract_id="best.contract_id", dim_divisor="best.dim_divisor"
        )
        return derive(
            with_terms,
            dim_weight_lbs=dimensional_weight("package_volume_cuin", "dim_divisor"),
            billable_weight_expected_lbs=billable_weight("dim_weight_lbs"),
            rating_weight_lbs=round_up_weight("billable_weight_expected_lbs"),
            billable_weight_basis=(
                "IF(dim_weight_lbs > actual_scale_weight_lbs, 'DIMENSIONAL', 'ACTUAL_SCALE')"
            ),
        )

    def add_zone(self, parcels: DataFrame) -> DataFrame:
        """Look up the zone by carrier and origin and destination ZIP prefixes."""
        join_keys = ["carrier_code", "origin_zip3", "dest_zip3"]
        return dimension_join(parcels, self._tables["zone_matrix"], join_keys)

    def add_commitment(self, parcels: DataFrame) -> DataFrame:
        """Add the delivery deadline, in clock hours from dock departure, and refund eligibility."""
        services = self._tables["service_levels"].drop("service_description")
        return derive(
            dimension_join(parcels, services, ["carrier_code", "service_level"]),
            guaranteed_delivery_timestamp=(
                "dock_departure_timestamp + make_dt_interval(0, guaranteed_transit_hours)"
            ),
        )

    def add_base_rate(self, parcels: DataFrame, day: str = "scan_date") -> DataFrame:
        """Add the rate card's weight tier and base rate. Requires a zone and a rating weight."""
        columns = (
            "weight_tier_min_lbs",
            "weight_tier_max_lbs",
            "contract_base_rate_usd",
        )
        rated = self.match_rates(
            parcels, day, **{column: f"best.{column}" for column in columns}
        )
        return derive(rated, has_rate_card_match="weight_tier_min_lbs IS NOT NULL")

    def add_expected_fuel(self, parcels: DataFrame) -> DataFrame:
        """Add the ship week's fuel surcharge on the base rate, with no fallback to other weeks."""
        with_fuel_index = self.match_fuel_weeks(
            parcels,
            "scan_date",
            fuel_index_week_start_date="best.week_start_date",
            fuel_surcharge_pct="best.fuel_surcharge_pct",
        )
        return derive(
            with_fuel_index,
            expected_fuel_surcharge_usd=money(
                "contract_base_rate_usd * fuel_surcharge_pct"
            ),
            has_fuel_index_match="fuel_index_week_start_date IS NOT NULL",
        )

    def match_terms(self, parcels: DataFrame, day: str, **columns: str) -> DataFrame:
        """Add columns from the carrier's contract terms in effect on ``day``."""
        period = Range(day, "effective_date", "expiration_date")
        terms = self._tables["contract_terms"].drop("billing_currency")
        return range_lookup(parcels, terms, ["carrier_code"], [period], columns)

    def match_rates(self, parcels: DataFrame, day: str, **columns: str) -> DataFrame:
        """Add columns from the rates in effect on ``day`` whose tier contains the rating weight."""
        ranges = [Range(day, "effective_date", "expiration_date"), WEIGHT_TIER]
        return range_lookup(
            parcels, self._tables["rate_card"], RATE_KEYS, ranges, columns
        )

    def match_fuel_weeks(
        self, parcels: DataFrame, day: str, **columns: str
    ) -> DataFrame:
        """Add columns from the carrier's fuel index weeks that contain ``day``."""
        week = Range(day, "week_start_date", "week_end_date")
        return range_lookup(
            parcels, self._tables["fuel_index"], ["carrier_code"], [week], columns
        )
