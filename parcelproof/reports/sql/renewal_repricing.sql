WITH renewed AS (
    WITH parcels AS (SELECT * REPLACE (DATE '2027-01-01' AS scan_date) FROM ({parcels}))
    FROM ({priced_parcels})
    WHERE has_rate_card_match
)
SELECT p.carrier_code, p.service_level, p.zone, count() AS parcel_count,
       count(r.tracking_id) AS compared_count,
       count() FILTER (r.rating_weight_lbs > p.rating_weight_lbs) AS heavier_count,
       sum(if(r.has_rate_card_match, p.contract_base_rate_usd, 0))::DECIMAL(18, 2)
           AS current_base_usd,
       sum(ifnull(r.contract_base_rate_usd, 0))::DECIMAL(18, 2) AS renewal_base_usd,
       (renewal_base_usd - current_base_usd)::DECIMAL(18, 2) AS increase_usd
FROM priced_parcels p LEFT JOIN renewed r USING (tracking_id)
WHERE p.has_rate_card_match
GROUP BY 1, 2, 3
