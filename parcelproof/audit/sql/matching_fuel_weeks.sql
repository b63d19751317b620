-- Every fuel week that fits a parcel, before one is chosen.
SELECT tracking_id, f.*
FROM parcels JOIN fuel_index f USING (carrier_code)
WHERE scan_date BETWEEN week_start_date AND week_end_date
