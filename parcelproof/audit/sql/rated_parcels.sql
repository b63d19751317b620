-- The division is done in whole hundredths, since DuckDB divides decimals as floats.
SELECT package_id, tracking_id, p.carrier_code, service_level, contract_id, dim_divisor, zone,
       guaranteed_transit_hours, is_gsr_eligible,
       p.* EXCLUDE (package_id, tracking_id, carrier_code, service_level, legacy_expected_cost_usd),
       (sign(package_volume_cuin) * sign(dim_divisor)
           * (((200 * abs(package_volume_cuin))::BIGINT + abs(dim_divisor))
               // nullif(2 * abs(dim_divisor), 0))
           * 0.01)::DECIMAL(14, 2) AS dim_weight_lbs,
       list_max([dim_weight_lbs, actual_scale_weight_lbs]) AS billable_weight_expected_lbs,
       ceil(billable_weight_expected_lbs)::INT AS rating_weight_lbs,
       if(dim_weight_lbs > actual_scale_weight_lbs, 'DIMENSIONAL', 'ACTUAL_SCALE')
           AS billable_weight_basis,
       dock_departure_timestamp + to_hours(guaranteed_transit_hours)
           AS guaranteed_delivery_timestamp
FROM parcels p
LEFT JOIN zone_matrix USING (carrier_code, origin_zip3, dest_zip3)
LEFT JOIN service_levels USING (carrier_code, service_level)
LEFT JOIN contract_terms t
    ON t.carrier_code = p.carrier_code AND scan_date BETWEEN effective_date AND expiration_date
QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY effective_date DESC) = 1
