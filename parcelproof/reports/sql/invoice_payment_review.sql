WITH billed AS (
    SELECT invoice_number, count() AS line_count, sum(usd)::DECIMAL(18, 2) AS billed_usd,
           count() FILTER (NOT audited) AS unaudited_line_count,
           sum(if(audited, 0, usd))::DECIMAL(18, 2) AS unaudited_usd
    FROM (
        SELECT invoice_number, ifnull(billed_total_usd, 0) AS usd,
               tracking_id IN (SELECT tracking_id FROM parcels) AS audited
        FROM invoice_lines
    )
    GROUP BY ALL
)
SELECT billed.*, count(anomaly_id) AS finding_count,
       ifnull(sum(recoverable_usd), 0)::DECIMAL(18, 2) AS disputed_usd
FROM billed LEFT JOIN finding_facts ON invoice_number IS NOT DISTINCT FROM primary_invoice_number
GROUP BY ALL
