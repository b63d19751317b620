WITH unzoned AS (
    SELECT p.carrier_code, origin_zip3, dest_zip3, zone_billed, billed_total_all_lines_usd,
           NOT regexp_full_match(origin_zip3 || dest_zip3, '[0-9]{6,6}') AS is_bad_address,
           count(zone_billed)
               OVER (PARTITION BY p.carrier_code, origin_zip3, dest_zip3, zone_billed) AS votes
    FROM rated_parcels p LEFT JOIN shipment_billing USING (tracking_id)
    WHERE zone IS NULL AND dim_divisor IS NOT NULL AND origin_zip3 || dest_zip3 IS NOT NULL
)
SELECT carrier_code, origin_zip3, dest_zip3, is_bad_address, count() AS parcel_count,
       sum(ifnull(billed_total_all_lines_usd, 0))::DECIMAL(18, 2) AS billed_usd,
       if(is_bad_address, NULL, first(zone_billed ORDER BY votes DESC, zone_billed))
           AS proposed_zone,
       if(is_bad_address, 0, max(votes)) AS agreeing_count
FROM unzoned
GROUP BY carrier_code, origin_zip3, dest_zip3, is_bad_address
