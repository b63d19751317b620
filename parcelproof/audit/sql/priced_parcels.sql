WITH chosen_rate AS (
    SELECT DISTINCT ON (tracking_id) * FROM matching_rates
    ORDER BY effective_date DESC, weight_tier_min_lbs DESC
), chosen_week AS (
    SELECT DISTINCT ON (tracking_id) * FROM matching_fuel_weeks ORDER BY week_start_date DESC
)
SELECT package_id, tracking_id, p.carrier_code, p.service_level, p.zone, rating_weight_lbs,
       scan_date, r.weight_tier_min_lbs, r.weight_tier_max_lbs, r.contract_base_rate_usd,
       w.week_start_date AS fuel_index_week_start_date, w.fuel_surcharge_pct,
       round(r.contract_base_rate_usd * w.fuel_surcharge_pct, 2)::DECIMAL(18, 2)
           AS expected_fuel_surcharge_usd,
       r.tracking_id IS NOT NULL AS has_rate_card_match,
       w.tracking_id IS NOT NULL AS has_fuel_index_match
FROM rated_parcels p
LEFT JOIN chosen_rate r USING (tracking_id)
LEFT JOIN chosen_week w USING (tracking_id)
