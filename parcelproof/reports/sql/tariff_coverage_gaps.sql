WITH gaps AS (
    SELECT r.carrier_code, r.service_level, r.scan_date, billed_total_all_lines_usd,
           unnest(['NO_CONTRACT', 'NO_ZONE', 'NO_SERVICE', 'NO_WEIGHT', 'NO_RATE', 'NO_FUEL_WEEK'])
               AS gap,
           unnest([dim_divisor IS NULL, r.zone IS NULL, guaranteed_transit_hours IS NULL,
                   r.rating_weight_lbs IS NULL, NOT has_rate_card_match, NOT has_fuel_index_match])
               AS applies
    FROM rated_parcels r
    JOIN priced_parcels USING (tracking_id)
    LEFT JOIN shipment_billing USING (tracking_id)
)
SELECT gap, carrier_code, service_level, count() AS parcel_count,
       sum(ifnull(billed_total_all_lines_usd, 0))::DECIMAL(18, 2) AS billed_usd,
       min(scan_date) AS first_scan_date, max(scan_date) AS last_scan_date
FROM gaps
WHERE applies
GROUP BY ALL
