-- One row per parcel and raised flag, with the code's place in the list, its gate and its claim.
SELECT * EXCLUDE (fired)
FROM (
    SELECT tracking_id, unnest(range(7)) AS place, unnest([1, 2, 3, 3, 3, 4, 5]) AS gate_number,
           unnest(['WEIGHT_INFLATION', 'BASE_RATE_OVERCHARGE', 'UNAUTHORIZED_RESIDENTIAL_FEE',
                   'UNAUTHORIZED_ADDRESS_CORRECTION_FEE', 'UNAUTHORIZED_ACCESSORIAL_OTHER',
                   'DUPLICATE_BILLING_COLLISION', 'SLA_DELIVERY_FAILURE_REFUND']) AS anomaly_code,
           unnest([is_weight_inflation, is_base_rate_overcharge, is_unauthorized_residential_fee,
                   is_unauthorized_address_correction_fee, is_unauthorized_other_accessorial,
                   is_duplicate_billing_collision, is_sla_delivery_failure]) AS fired,
           unnest([0, base_rate_recovery_usd + fuel_recovery_usd, unauthorized_residential_fee_usd,
                   unauthorized_address_correction_fee_usd, unauthorized_other_accessorial_usd,
                   duplicate_recovery_usd, gsr_refund_usd])::DECIMAL(18, 2) AS recoverable_usd
    FROM recovery_attribution
    NATURAL JOIN gate_weight
    NATURAL JOIN gate_rate_and_fuel
    NATURAL JOIN gate_fees
    NATURAL JOIN gate_duplicate
    NATURAL JOIN gate_late_delivery
)
WHERE fired
