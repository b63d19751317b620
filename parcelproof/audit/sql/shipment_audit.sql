SELECT tracking_id, r.package_id, r.carrier_code, r.contract_id, r.service_level,
       r.origin_warehouse, r.origin_zip, r.dest_zip, r.zone, r.scan_timestamp, r.scan_date,
       r.dock_departure_timestamp, r.actual_scale_weight_lbs, r.package_length_in,
       r.package_width_in, r.package_height_in, r.package_volume_cuin, r.dim_divisor,
       r.dim_weight_lbs, r.billable_weight_expected_lbs, r.rating_weight_lbs,
       r.billable_weight_basis, r.dest_address_type, r.is_dest_address_cass_validated,
       p.weight_tier_min_lbs, p.weight_tier_max_lbs, p.contract_base_rate_usd,
       p.fuel_index_week_start_date, p.fuel_surcharge_pct, p.expected_fuel_surcharge_usd,
       p.has_rate_card_match, p.has_fuel_index_match, r.guaranteed_transit_hours, r.is_gsr_eligible,
       r.guaranteed_delivery_timestamp, expected_total_cost_usd, b.primary_invoice_number,
       b.primary_source_channel, b.primary_invoice_date, b.service_level_billed, b.zone_billed,
       b.billed_weight_lbs, b.billed_base_rate_usd, b.billed_fuel_surcharge_usd,
       b.billed_accessorial_usd, b.billed_total_usd, b.authorized_accessorial_usd,
       b.unauthorized_accessorial_usd, b.unauthorized_accessorial_codes,
       b.actual_delivery_timestamp, b.billed_line_count, b.distinct_invoice_number_count,
       b.distinct_source_channel_count, b.all_invoice_numbers, b.all_source_channels,
       b.billed_total_all_lines_usd, d.duplicate_billed_amount_usd, has_carrier_invoice,
       weight_variance_lbs, is_weight_inflation, base_rate_variance_usd, is_base_rate_overcharge,
       fuel_surcharge_variance_usd, is_fuel_surcharge_overcharge, f.is_unauthorized_residential_fee,
       f.unauthorized_residential_fee_usd, f.is_unauthorized_address_correction_fee,
       f.unauthorized_address_correction_fee_usd, unauthorized_other_accessorial_usd,
       is_unauthorized_other_accessorial, is_duplicate_billing_collision, delivery_variance_hours,
       is_sla_delivery_failure, is_service_level_mismatch, is_zone_mismatch, gsr_refund_usd,
       base_rate_recovery_usd, fuel_recovery_usd, accessorial_recovery_usd, duplicate_recovery_usd,
       total_variance_usd, anomaly_codes, anomaly_count, total_recoverable_usd, audit_status,
       dispute_priority
FROM rated_parcels r
JOIN priced_parcels p USING (tracking_id)
JOIN gate_weight USING (tracking_id)
JOIN gate_rate_and_fuel USING (tracking_id)
JOIN gate_fees f USING (tracking_id)
JOIN gate_duplicate d USING (tracking_id)
JOIN gate_late_delivery USING (tracking_id)
JOIN billing_mismatches USING (tracking_id)
JOIN recovery_attribution USING (tracking_id)
JOIN audit_triage USING (tracking_id)
LEFT JOIN shipment_billing b USING (tracking_id)
