"""The five audit gates, which validate a parcel's primary charge against its scan and contract.

Each gate adds columns to the output of ``join_charges``. Variances are signed, and null if either
operand is null. Flags are never null: they default to false when data is missing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from parcelproof.audit import fees
from parcelproof.functions import (
    derive,
    flag,
    literal,
    money,
    seconds_between,
    zero_sum,
)
from parcelproof.settings import DEFAULTS, Settings


def join_charges(parcels: DataFrame, charges: DataFrame) -> DataFrame:
    """Left join parcels to their charges, keeping the carrier code from the scan."""
    joined = parcels.join(charges.drop("carrier_code"), "tracking_id", "left")
    return derive(joined, has_carrier_invoice="billed_line_count IS NOT NULL")


def exceeds(variance: str, tolerance: Decimal) -> str:
    """Return a SQL predicate: the variance is non-null and strictly above the tolerance."""
    return flag(f"{variance} > {literal(tolerance)}")


def is_late(
    grace_minutes: Decimal, delivered: str = "actual_delivery_timestamp"
) -> str:
    """Return a SQL predicate: delivery was strictly after the deadline plus the grace period."""
    return exceeds(
        seconds_between("guaranteed_delivery_timestamp", delivered), grace_minutes * 60
    )


def is_refundable(
    grace_minutes: Decimal, delivered: str = "actual_delivery_timestamp"
) -> str:
    """Return a SQL predicate: delivery was late on a service with a money-back guarantee."""
    return flag(f"is_gsr_eligible AND {is_late(grace_minutes, delivered)}")


def weight(billed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Gate 1: compare the billed weight with the billable weight before it is rounded up."""
    return derive(
        billed,
        weight_variance_lbs=(
            "CAST(billed_weight_lbs - billable_weight_expected_lbs AS DECIMAL(14, 2))"
        ),
        is_weight_inflation=exceeds(
            "weight_variance_lbs", settings.weight_variance_tolerance_lbs
        ),
    )


def base_rate(billed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Gate 2: compare the billed base rate with the rate card."""
    tolerance = settings.base_rate_variance_tolerance_usd
    return derive(
        billed,
        base_rate_variance_usd=money("billed_base_rate_usd - contract_base_rate_usd"),
        is_base_rate_overcharge=exceeds("base_rate_variance_usd", tolerance),
    )


def fuel(billed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Gate 2: compare the billed fuel surcharge with the amount due on the contract base rate."""
    tolerance = settings.fuel_variance_tolerance_usd
    return derive(
        billed,
        fuel_surcharge_variance_usd=money(
            "billed_fuel_surcharge_usd - expected_fuel_surcharge_usd"
        ),
        is_fuel_surcharge_overcharge=exceeds("fuel_surcharge_variance_usd", tolerance),
    )


def unauthorized_fees(billed: DataFrame) -> DataFrame:
    """Gate 3: validate the primary invoice's itemized and other fees against the address."""
    itemized = " + ".join(
        f"{base_name}_usd" for base_name in fees.ITEMIZED_FEES.values()
    )
    return derive(
        fees.split_fees_by_authorization(billed),
        unauthorized_other_accessorial_usd=money(
            f"unauthorized_accessorial_usd - ({itemized})"
        ),
        is_unauthorized_other_accessorial="unauthorized_other_accessorial_usd > 0",
    )


def duplicate(billed: DataFrame) -> DataFrame:
    """Gate 4: flag parcels billed on more than one invoice or channel.

    Duplicate lines within one invoice count toward the duplicate amount but do not set the flag.
    """
    source_count = (
        "greatest(distinct_invoice_number_count, distinct_source_channel_count)"
    )
    return derive(
        billed,
        is_duplicate_billing_collision=flag(f"{source_count} > 1"),
        duplicate_billed_amount_usd=zero_sum("beyond_primary_usd"),
    )


def late_delivery(billed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Gate 5: compare the reported delivery with the deadline. The flag uses unrounded times."""
    delay_seconds = seconds_between(
        "guaranteed_delivery_timestamp", "actual_delivery_timestamp"
    )
    return derive(
        billed,
        delivery_variance_hours=f"CAST({delay_seconds} / 3600 AS DECIMAL(12, 2))",
        is_sla_delivery_failure=is_refundable(settings.sla_grace_minutes),
    )


def mismatches(billed: DataFrame) -> DataFrame:
    """Flag billed service level and zone mismatches. These support claims but never create one."""
    return derive(
        billed,
        is_service_level_mismatch=flag("service_level != service_level_billed"),
        is_zone_mismatch=flag("zone != zone_billed"),
    )
