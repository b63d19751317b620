SELECT tracking_id, package_id, invoice_line_id, scan_timestamp, invoice_received_at,
       (invoice_date - scan_date)::INT AS billing_lag_days,
       (billed_weight_lbs - actual_scale_weight_lbs)::DECIMAL(14, 2) AS weight_over_scale_lbs
FROM clean_scans JOIN clean_edi_invoices USING (tracking_id)
WHERE tracking_id != ''
  AND invoice_received_at BETWEEN scan_timestamp AND scan_timestamp + INTERVAL 45 DAY
