WITH claimed AS (
    SELECT tracking_id, sum(recoverable_usd) FILTER (gate_number = 2) AS rate,
           sum(recoverable_usd) FILTER (gate_number = 3) AS fee,
           sum(recoverable_usd) FILTER (gate_number = 4) AS duplicate
    FROM fired_codes
    GROUP BY ALL
), differences AS (
    SELECT tracking_id, audit_status,
           base_rate_recovery_usd + fuel_recovery_usd - ifnull(rate, 0)
               AS unclaimed_rate_and_fuel_usd,
           accessorial_recovery_usd - ifnull(fee, 0) AS unclaimed_fee_usd,
           duplicate_recovery_usd - ifnull(duplicate, 0) AS unclaimed_duplicate_usd,
           unclaimed_rate_and_fuel_usd + unclaimed_fee_usd + unclaimed_duplicate_usd
               AS unclaimed_usd
    FROM shipment_audit LEFT JOIN claimed USING (tracking_id)
)
SELECT tracking_id, audit_status, COLUMNS('_usd$')::DECIMAL(18, 2)
FROM differences
WHERE unclaimed_rate_and_fuel_usd != 0 OR unclaimed_fee_usd != 0 OR unclaimed_duplicate_usd != 0
