SELECT *, count() AS record_count
FROM (
    SELECT 'raw_package_scans', 'package_id', package_id FROM raw_package_scans
    UNION ALL SELECT 'raw_package_scans', 'tracking_id', tracking_id FROM raw_package_scans
    UNION ALL SELECT 'raw_edi_invoices', 'edi_record_id', edi_record_id FROM raw_edi_invoices
    UNION ALL SELECT 'raw_portal_invoices', 'portal_record_id', portal_record_id::TEXT
              FROM raw_portal_invoices
    UNION ALL SELECT 'raw_accessorial_charges', 'accessorial_charge_id', accessorial_charge_id
              FROM raw_accessorial_charges
    UNION ALL SELECT 'clean_scans', 'package_id', package_id FROM clean_scans
    UNION ALL SELECT 'clean_scans', 'tracking_id', tracking_id FROM clean_scans
    UNION ALL SELECT 'invoice_lines', 'invoice_line_id', invoice_line_id FROM invoice_lines
    UNION ALL SELECT 'clean_fee_lines', 'accessorial_charge_id', accessorial_charge_id
              FROM clean_fee_lines
) keys(relation, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING record_count > 1
