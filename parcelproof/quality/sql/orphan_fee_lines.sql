SELECT * EXCLUDE (source_channel, charge_line_number, invoice_date)
FROM (
    SELECT 'SCAN' AS missing_parent, *
    FROM clean_fee_lines ANTI JOIN clean_scans USING (tracking_id)
    UNION ALL
    SELECT 'TARIFF', * FROM clean_fee_lines ANTI JOIN accessorial_tariff USING (accessorial_code)
    WHERE accessorial_code IS NOT NULL
)
