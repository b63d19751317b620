SELECT tracking_id, scan_date, min(effective_date) AS future_effective_date,
       min(effective_date - scan_date)::INT AS days_early, g.contract_base_rate_usd,
       billed_base_rate_usd, base_rate_variance_usd
FROM gate_rate_and_fuel g
JOIN rated_parcels USING (tracking_id)
JOIN rate_card future USING (carrier_code, service_level, zone)
WHERE is_base_rate_overcharge AND future.contract_base_rate_usd = billed_base_rate_usd
  AND rating_weight_lbs BETWEEN weight_tier_min_lbs AND weight_tier_max_lbs
  AND effective_date > scan_date
GROUP BY ALL
