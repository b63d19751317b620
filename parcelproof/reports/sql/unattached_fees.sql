SELECT tracking_id, invoice_number, accessorial_line_count, billed_accessorial_usd,
       unauthorized_accessorial_usd, unauthorized_accessorial_codes,
       tracking_id IN (SELECT tracking_id FROM invoice_lines) AS has_other_lines
FROM invoice_fees ANTI JOIN invoice_lines USING (tracking_id, invoice_number)
