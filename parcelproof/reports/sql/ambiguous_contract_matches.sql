SELECT tracking_id, table_name, count() AS match_count, min(starts) AS earliest_start_date,
       max(starts) AS chosen_start_date
FROM (
    SELECT tracking_id, 'contract_terms' AS table_name, effective_date AS starts
    FROM parcels JOIN contract_terms USING (carrier_code)
    WHERE scan_date BETWEEN effective_date AND expiration_date
    UNION ALL SELECT tracking_id, 'rate_card', effective_date FROM matching_rates
    UNION ALL SELECT tracking_id, 'fuel_index', week_start_date FROM matching_fuel_weeks
)
GROUP BY ALL
HAVING match_count > 1
