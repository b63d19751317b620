-- Every rate card row that fits a parcel, before one is chosen.
SELECT tracking_id, r.*
FROM rated_parcels JOIN rate_card r USING (carrier_code, service_level, zone)
WHERE rating_weight_lbs BETWEEN weight_tier_min_lbs AND weight_tier_max_lbs
  AND scan_date BETWEEN effective_date AND expiration_date
