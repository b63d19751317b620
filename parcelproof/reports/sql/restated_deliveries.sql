WITH reported AS (
    SELECT tracking_id, count(DISTINCT delivery_timestamp) AS times,
           min(delivery_timestamp) AS earliest, max(delivery_timestamp) AS latest
    FROM invoice_lines
    GROUP BY ALL
)
SELECT tracking_id, guaranteed_delivery_timestamp, times AS reported_time_count,
       earliest AS earliest_delivery_timestamp, latest AS latest_delivery_timestamp,
       actual_delivery_timestamp,
       (is_gsr_eligible AND latest > guaranteed_delivery_timestamp + INTERVAL 15 MINUTE
           AND earliest <= guaranteed_delivery_timestamp + INTERVAL 15 MINUTE) IS TRUE
           AS is_refund_at_stake
FROM gate_late_delivery JOIN reported USING (tracking_id)
WHERE times > 1
