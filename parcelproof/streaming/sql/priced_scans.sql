-- Each scan is made a parcel of its own by a serial number in front of its tracking id.
WITH parcels AS (
    SELECT * REPLACE (printf('%012d', row_number() OVER (ORDER BY s)) || tracking_id AS tracking_id)
    FROM clean_scans s
)
SELECT tracking_id[13:] AS tracking_id, r.package_id, scan_timestamp, contract_id, r.zone,
       r.rating_weight_lbs, contract_base_rate_usd, expected_fuel_surcharge_usd,
       guaranteed_delivery_timestamp, has_rate_card_match
FROM ({rated_parcels}) r JOIN ({priced_parcels}) USING (tracking_id)
