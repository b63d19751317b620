SELECT tracking_id, count() AS line_count, count(DISTINCT invoice_number) AS invoice_count,
       sum(ifnull(billed_total_usd, 0))::DECIMAL(18, 2) AS billed_usd,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM invoice_lines ANTI JOIN clean_scans USING (tracking_id)
GROUP BY ALL
