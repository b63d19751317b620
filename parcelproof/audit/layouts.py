"""Output columns of the published tables. Downstream consumers depend on this column order."""

RATED_PARCELS_COLUMNS = """
    package_id tracking_id carrier_code service_level contract_id dim_divisor zone
    guaranteed_transit_hours is_gsr_eligible actual_scale_weight_lbs package_length_in
    package_width_in package_height_in package_volume_cuin origin_warehouse origin_zip origin_zip3
    dest_zip dest_zip3 dest_address_type is_dest_address_cass_validated scan_timestamp scan_date
    dock_departure_timestamp dim_weight_lbs billable_weight_expected_lbs rating_weight_lbs
    billable_weight_basis guaranteed_delivery_timestamp
""".split()

PRICED_PARCELS_COLUMNS = """
    package_id tracking_id carrier_code service_level zone rating_weight_lbs scan_date
    weight_tier_min_lbs weight_tier_max_lbs contract_base_rate_usd fuel_index_week_start_date
    fuel_surcharge_pct expected_fuel_surcharge_usd has_rate_card_match has_fuel_index_match
""".split()

SHIPMENT_BILLING_COLUMNS = """
    tracking_id primary_invoice_line_id primary_invoice_number primary_source_channel carrier_code
    service_level_billed zone_billed primary_invoice_date billed_weight_lbs billed_base_rate_usd
    billed_fuel_surcharge_usd billed_accessorial_usd billed_total_usd authorized_accessorial_usd
    unauthorized_accessorial_usd is_unauthorized_residential_fee unauthorized_residential_fee_usd
    is_unauthorized_address_correction_fee unauthorized_address_correction_fee_usd
    unauthorized_accessorial_codes actual_delivery_timestamp billed_line_count
    distinct_invoice_number_count distinct_source_channel_count all_invoice_numbers
    all_source_channels max_billed_weight_lbs billed_total_all_lines_usd
    unauthorized_accessorial_all_lines_usd duplicate_billed_amount_usd
""".split()

# Six column groups: shipment, measurements, contract, billing, gate checks and audit result.
SHIPMENT_AUDIT_COLUMNS = """
    tracking_id package_id carrier_code contract_id service_level origin_warehouse origin_zip
    dest_zip zone scan_timestamp scan_date dock_departure_timestamp

    actual_scale_weight_lbs package_length_in package_width_in package_height_in
    package_volume_cuin dim_divisor dim_weight_lbs billable_weight_expected_lbs rating_weight_lbs
    billable_weight_basis dest_address_type is_dest_address_cass_validated

    weight_tier_min_lbs weight_tier_max_lbs contract_base_rate_usd fuel_index_week_start_date
    fuel_surcharge_pct expected_fuel_surcharge_usd has_rate_card_match has_fuel_index_match
    guaranteed_transit_hours is_gsr_eligible guaranteed_delivery_timestamp expected_total_cost_usd

    primary_invoice_number primary_source_channel primary_invoice_date service_level_billed
    zone_billed billed_weight_lbs billed_base_rate_usd billed_fuel_surcharge_usd
    billed_accessorial_usd billed_total_usd authorized_accessorial_usd unauthorized_accessorial_usd
    unauthorized_accessorial_codes actual_delivery_timestamp billed_line_count
    distinct_invoice_number_count distinct_source_channel_count all_invoice_numbers
    all_source_channels billed_total_all_lines_usd duplicate_billed_amount_usd has_carrier_invoice

    weight_variance_lbs is_weight_inflation base_rate_variance_usd is_base_rate_overcharge
    fuel_surcharge_variance_usd is_fuel_surcharge_overcharge is_unauthorized_residential_fee
    unauthorized_residential_fee_usd is_unauthorized_address_correction_fee
    unauthorized_address_correction_fee_usd unauthorized_other_accessorial_usd
    is_unauthorized_other_accessorial is_duplicate_billing_collision delivery_variance_hours
    is_sla_delivery_failure is_service_level_mismatch is_zone_mismatch

    gsr_refund_usd base_rate_recovery_usd fuel_recovery_usd accessorial_recovery_usd
    duplicate_recovery_usd total_variance_usd anomaly_codes anomaly_count total_recoverable_usd
    audit_status dispute_priority
""".split()

DISPUTE_FINDINGS_COLUMNS = """
    anomaly_id tracking_id package_id carrier_code contract_id primary_invoice_number
    primary_source_channel primary_invoice_date service_level origin_warehouse dest_zip zone
    scan_date gate_number anomaly_code gate_name recoverable_usd dispute_evidence
    expected_total_cost_usd billed_total_all_lines_usd total_variance_usd
    shipment_total_recoverable_usd shipment_anomaly_codes shipment_anomaly_count dispute_priority
""".split()
