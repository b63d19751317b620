"""The seven anomaly types, each with its flag column, claim columns and evidence template."""

from __future__ import annotations

from typing import NamedTuple


class Anomaly(NamedTuple):
    """An anomaly type. ``flag``, ``claims`` and ``evidence`` placeholders name audit columns."""

    code: str
    gate: int
    flag: str
    claims: tuple[str, ...]
    evidence: str


GATE_NAMES = {
    1: "Billed weight",
    2: "Contract rate",
    3: "Add-on fees",
    4: "Repeat billing",
    5: "Delivery guarantee",
}

# This order determines how a parcel's anomaly codes are listed. Weight inflation has no claim
# amount of its own: any resulting overcharge is captured in the base rate.
ANOMALIES = (
    Anomaly(
        code="WEIGHT_INFLATION",
        gate=1,
        flag="is_weight_inflation",
        claims=(),
        evidence=(
            "The box weighed {actual_scale_weight_lbs} lb on the warehouse scale and measured "
            "{package_length_in} by {package_width_in} by {package_height_in} in, which divisor "
            "{dim_divisor} turns into {dim_weight_lbs} lb, so {billable_weight_expected_lbs} lb is "
            "billable; the invoice shows {billed_weight_lbs} lb, or {weight_variance_lbs} lb more."
        ),
    ),
    Anomaly(
        code="BASE_RATE_OVERCHARGE",
        gate=2,
        flag="is_base_rate_overcharge",
        claims=("base_rate_recovery_usd", "fuel_recovery_usd"),
        evidence=(
            "Under agreement {contract_id} the price of {service_level} to zone {zone} at "
            "{rating_weight_lbs} lb (tier {weight_tier_min_lbs} to {weight_tier_max_lbs} lb) is "
            "{contract_base_rate_usd} USD, plus {expected_fuel_surcharge_usd} USD of fuel at the "
            "fraction {fuel_surcharge_pct} set for the week from {fuel_index_week_start_date}; "
            "the invoice asks {billed_base_rate_usd} USD, or {base_rate_variance_usd} USD more, "
            "plus {billed_fuel_surcharge_usd} USD of fuel."
        ),
    ),
    Anomaly(
        code="UNAUTHORIZED_RESIDENTIAL_FEE",
        gate=3,
        flag="is_unauthorized_residential_fee",
        claims=("unauthorized_residential_fee_usd",),
        evidence=(
            "The destination in ZIP {dest_zip} is on record as {dest_address_type} and the tariff "
            "does not allow the {unauthorized_residential_fee_usd} USD home delivery fee for it."
        ),
    ),
    Anomaly(
        code="UNAUTHORIZED_ADDRESS_CORRECTION_FEE",
        gate=3,
        flag="is_unauthorized_address_correction_fee",
        claims=("unauthorized_address_correction_fee_usd",),
        evidence=(
            "Given the postal validation on record for the address in ZIP {dest_zip} the tariff "
            "does not allow the {unauthorized_address_correction_fee_usd} USD charged to amend it."
        ),
    ),
    Anomaly(
        code="UNAUTHORIZED_ACCESSORIAL_OTHER",
        gate=3,
        flag="is_unauthorized_other_accessorial",
        claims=("unauthorized_other_accessorial_usd",),
        evidence=(
            "Apart from any home delivery or address fee, {unauthorized_other_accessorial_usd} USD "
            "of this invoice has no basis in the tariff (all fee codes refused: "
            "{coalesce(unauthorized_accessorial_codes, 'unspecified')})."
        ),
    ),
    Anomaly(
        code="DUPLICATE_BILLING_COLLISION",
        gate=4,
        flag="is_duplicate_billing_collision",
        claims=("duplicate_recovery_usd",),
        evidence=(
            "The parcel was first charged {billed_total_usd} USD, yet its {billed_line_count} "
            "lines come to {billed_total_all_lines_usd} USD, a difference of "
            "{duplicate_billed_amount_usd} USD (invoices: {distinct_invoice_number_count} "
            "[{all_invoice_numbers}]; channels: {distinct_source_channel_count} "
            "[{all_source_channels}])."
        ),
    ),
    Anomaly(
        code="SLA_DELIVERY_FAILURE_REFUND",
        gate=5,
        flag="is_sla_delivery_failure",
        claims=("gsr_refund_usd",),
        evidence=(
            "{service_level} promises delivery within {guaranteed_transit_hours} hours: having "
            "left at {dock_departure_timestamp} the parcel was due by "
            "{guaranteed_delivery_timestamp} but arrived at {actual_delivery_timestamp} "
            "({delivery_variance_hours} hours over), so {gsr_refund_usd} USD is to be refunded."
        ),
    ),
)
