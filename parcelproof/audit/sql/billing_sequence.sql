SELECT tracking_id, billing_sequence, invoice_line_id, invoice_number, source_channel, invoice_date,
       invoice_received_at, billed_total_usd, COLUMNS('accessorial_usd$'),
       is_unauthorized_residential_fee, unauthorized_residential_fee_usd,
       is_unauthorized_address_correction_fee, unauthorized_address_correction_fee_usd,
       unauthorized_accessorial_codes
FROM sequenced_lines
