SELECT relation, column_name, record_id, tracking_id
FROM (
    SELECT 'raw_package_scans' AS relation, package_id AS record_id, tracking_id,
           unnest(['tracking_id', 'actual_scale_weight']) AS column_name,
           unnest([tracking_id, actual_scale_weight::TEXT]) AS value
    FROM raw_package_scans
    UNION ALL
    SELECT 'raw_edi_invoices', edi_record_id, tracking_id,
           unnest(['tracking_id', 'carrier_invoice_id', 'invoice_date']),
           unnest([tracking_id, carrier_invoice_id, invoice_date::TEXT])
    FROM raw_edi_invoices
    UNION ALL
    SELECT 'raw_portal_invoices', portal_record_id::TEXT, tracking_id,
           unnest(['tracking_id', 'invoice_number']), unnest([tracking_id, invoice_number])
    FROM raw_portal_invoices
    UNION ALL
    SELECT 'raw_accessorial_charges', accessorial_charge_id, tracking_id,
           unnest(['tracking_id', 'invoice_number', 'accessorial_code', 'accessorial_amount']),
           unnest([tracking_id, invoice_number, accessorial_code, accessorial_amount::TEXT])
    FROM raw_accessorial_charges
)
WHERE value IS NULL
