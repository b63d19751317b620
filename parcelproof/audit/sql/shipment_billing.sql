WITH overall AS (
    SELECT tracking_id, count() AS lines, min(delivery_timestamp) AS earliest,
           list_sort(list_distinct(list(invoice_number))) AS invoices,
           list_sort(list_distinct(list(source_channel))) AS channels,
           max(billed_weight_lbs) AS heaviest, sum(billed_total_usd)::DECIMAL(18, 2) AS billed,
           sum(unauthorized_accessorial_usd)::DECIMAL(18, 2) AS refused
    FROM sequenced_lines
    GROUP BY ALL
)
SELECT tracking_id, COLUMNS('^(invoice_line_id|invoice_number|source_channel)$') AS "primary_\1",
       carrier_code, service_level_billed, zone_billed, invoice_date AS primary_invoice_date,
       COLUMNS('^billed_(weight|base|fuel)'), billed_accessorial_usd, billed_total_usd,
       COLUMNS('authorized_accessorial_usd$'),
       is_unauthorized_residential_fee, unauthorized_residential_fee_usd,
       is_unauthorized_address_correction_fee, unauthorized_address_correction_fee_usd,
       unauthorized_accessorial_codes,
       ifnull(delivery_timestamp, earliest) AS actual_delivery_timestamp,
       lines AS billed_line_count, len(invoices) AS distinct_invoice_number_count,
       len(channels) AS distinct_source_channel_count,
       list_aggregate(invoices, 'string_agg', ' | ') AS all_invoice_numbers,
       list_aggregate(channels, 'string_agg', ' | ') AS all_source_channels,
       heaviest AS max_billed_weight_lbs, billed AS billed_total_all_lines_usd,
       refused AS unauthorized_accessorial_all_lines_usd,
       (billed - billed_total_usd)::DECIMAL(18, 2) AS duplicate_billed_amount_usd
FROM sequenced_lines JOIN overall USING (tracking_id)
WHERE billing_sequence = 1
