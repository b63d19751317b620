WITH settings AS (
    SELECT 2.00 AS weight_slack, 0.50 AS rate_slack, 0.10 AS fuel_slack,
           INTERVAL 30 MINUTE AS grace, 'ZVX' AS carrier
)
SELECT tracking_id, carrier_code, contract_base_rate_usd, is_weight_inflation,
       is_base_rate_overcharge, is_fuel_surcharge_overcharge, is_sla_delivery_failure,
       anomaly_codes, total_recoverable_usd, audit_status, dispute_priority
FROM ({shipment_audit})
