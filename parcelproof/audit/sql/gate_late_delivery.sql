-- A hundredth of an hour is 36,000,000 microseconds.
WITH timed AS (
    SELECT tracking_id, is_gsr_eligible, guaranteed_delivery_timestamp, actual_delivery_timestamp,
           epoch_us(actual_delivery_timestamp) - epoch_us(guaranteed_delivery_timestamp) AS micros
    FROM rated_parcels LEFT JOIN shipment_billing USING (tracking_id)
)
SELECT * EXCLUDE (micros),
       (sign(micros) * ((abs(micros) + 18000000) // 36000000) * 0.01)::DECIMAL(12, 2)
           AS delivery_variance_hours,
       (is_gsr_eligible AND to_microseconds(micros) > (SELECT grace FROM settings)) IS TRUE
           AS is_sla_delivery_failure
FROM timed
