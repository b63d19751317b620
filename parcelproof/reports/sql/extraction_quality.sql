SELECT string_split(extraction_source, ':')[1] AS document_kind,
       date_trunc('month', invoice_received_at)::DATE AS extraction_month, count() AS line_count,
       count() FILTER (l.billed_base_rate_usd IS NULL OR l.billed_fuel_surcharge_usd IS NULL
                       OR l.billed_total_usd IS NULL) AS missing_amount_count,
       count(unexplained_usd) AS footing_failure_count,
       ifnull(sum(abs(unexplained_usd)), 0)::DECIMAL(18, 2) AS unexplained_abs_usd,
       count() FILTER (l.tracking_id NOT IN (SELECT tracking_id FROM clean_scans))
           AS unscanned_count
FROM clean_portal_invoices l
LEFT JOIN check_invoice_footing USING (source_channel, invoice_line_id)
JOIN raw_portal_invoices ON invoice_line_id = concat('PORTAL-', portal_record_id)
GROUP BY 1, 2
