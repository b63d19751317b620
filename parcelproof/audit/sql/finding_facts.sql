-- The findings without their wording: in its place, the values that the evidence must state.
SELECT concat(tracking_id, '::', anomaly_code) AS anomaly_id, *,
       COLUMNS('^(total_recoverable_usd|anomaly_codes|anomaly_count)$') AS "shipment_\1",
       CASE place
           WHEN 0 THEN [billed_weight_lbs::TEXT, actual_scale_weight_lbs::TEXT,
                        dim_weight_lbs::TEXT, billable_weight_expected_lbs::TEXT,
                        package_length_in::TEXT, package_width_in::TEXT, package_height_in::TEXT,
                        dim_divisor::TEXT, weight_variance_lbs::TEXT]
           WHEN 1 THEN [billed_base_rate_usd::TEXT, contract_base_rate_usd::TEXT,
                        base_rate_variance_usd::TEXT, service_level, zone::TEXT,
                        rating_weight_lbs::TEXT, weight_tier_min_lbs::TEXT,
                        weight_tier_max_lbs::TEXT, contract_id, billed_fuel_surcharge_usd::TEXT,
                        expected_fuel_surcharge_usd::TEXT, fuel_index_week_start_date::TEXT,
                        fuel_surcharge_pct::TEXT]
           WHEN 2 THEN [recoverable_usd::TEXT, dest_zip, dest_address_type]
           WHEN 3 THEN [recoverable_usd::TEXT, dest_zip]
           WHEN 4 THEN [recoverable_usd::TEXT,
                        ifnull(unauthorized_accessorial_codes, 'unspecified')]
           WHEN 5 THEN [billed_line_count::TEXT, distinct_source_channel_count::TEXT,
                        distinct_invoice_number_count::TEXT, all_invoice_numbers,
                        all_source_channels, billed_total_all_lines_usd::TEXT,
                        billed_total_usd::TEXT, recoverable_usd::TEXT]
           WHEN 6 THEN [service_level, guaranteed_transit_hours::TEXT,
                        dock_departure_timestamp::TEXT, guaranteed_delivery_timestamp::TEXT,
                        actual_delivery_timestamp::TEXT, delivery_variance_hours::TEXT,
                        recoverable_usd::TEXT]
       END AS facts,
       list_count(facts) = len(facts) AS has_evidence
FROM fired_codes JOIN shipment_audit USING (tracking_id)
