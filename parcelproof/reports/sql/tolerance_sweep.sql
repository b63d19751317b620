WITH trials AS (
    SELECT setting, unnest(candidates)::DECIMAL(8, 2) AS candidate, usual, unit
    FROM (VALUES ('weight_variance_tolerance_lbs', [0.5, 1, 2, 3, 5], 1, 1),
                 ('base_rate_variance_tolerance_usd', [0, 0.05, 0.25, 1, 5], 0.05, 1),
                 ('fuel_variance_tolerance_usd', [0, 0.10, 0.25, 0.50, 1], 0.25, 1),
                 ('sla_grace_minutes', [0, 15, 30, 60, 240], 15, 60000000)
         ) listed(setting, candidates, usual, unit)
), measured AS (
    SELECT billed_total_usd,
           unnest(['weight_variance_tolerance_lbs', 'base_rate_variance_tolerance_usd',
                   'fuel_variance_tolerance_usd', 'sla_grace_minutes']) AS setting,
           unnest([weight_variance_lbs, base_rate_variance_usd, fuel_surcharge_variance_usd,
                   if(is_gsr_eligible, epoch_us(d.actual_delivery_timestamp)
                                       - epoch_us(guaranteed_delivery_timestamp), NULL)]) AS excess
    FROM gate_weight
    JOIN gate_rate_and_fuel USING (tracking_id)
    JOIN gate_late_delivery d USING (tracking_id)
    JOIN shipment_billing USING (tracking_id)
)
SELECT setting, candidate, count() FILTER (excess > candidate * unit) AS flagged_count,
       ifnull(sum(billed_total_usd) FILTER (excess > candidate * unit), 0)::DECIMAL(18, 2)
           AS flagged_billed_usd,
       flagged_count - count() FILTER (excess > usual::DECIMAL(8, 2) * unit) AS change_from_default
FROM trials LEFT JOIN measured USING (setting)
GROUP BY 1, 2
