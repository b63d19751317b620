SELECT carrier_code, service_level, zone,
       date_trunc('month', dock_departure_timestamp)::DATE AS departure_month,
       count() AS delivered_count,
       count() FILTER (actual_delivery_timestamp
                       > g.guaranteed_delivery_timestamp + INTERVAL 15 MINUTE) AS late_count,
       count() FILTER (is_sla_delivery_failure) AS refundable_count,
       1 - late_count / delivered_count AS on_time_share,
       list_sort(list(delivery_variance_hours))[(50 * count() + 99) // 100]
           AS median_variance_hours,
       list_sort(list(delivery_variance_hours))[(95 * count() + 99) // 100] AS p95_variance_hours
FROM gate_late_delivery g JOIN rated_parcels USING (tracking_id)
WHERE delivery_variance_hours IS NOT NULL
GROUP BY 1, 2, 3, 4
