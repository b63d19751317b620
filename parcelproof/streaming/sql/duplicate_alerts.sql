SELECT tracking_id, count() AS line_count, count(DISTINCT invoice_number) AS invoice_count,
       count(DISTINCT source_channel) AS channel_count,
       sum(ifnull(billed_total_usd, 0))::DECIMAL(18, 2) AS billed_usd,
       min(invoice_received_at) AS first_received_at, max(invoice_received_at) AS last_received_at
FROM invoice_lines
WHERE tracking_id != ''
GROUP BY ALL
HAVING invoice_count > 1 OR channel_count > 1
