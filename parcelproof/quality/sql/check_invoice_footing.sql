SELECT invoice_line_id, tracking_id, invoice_number, source_channel, COLUMNS('^billed_(base|fuel)'),
       ifnull(fees, 0)::DECIMAL(18, 2) AS accessorial_usd, billed_total_usd,
       (billed_total_usd - accessorial_usd - billed_fuel_surcharge_usd - billed_base_rate_usd)
           ::DECIMAL(18, 2) AS unexplained_usd
FROM invoice_lines
LEFT JOIN (
    SELECT tracking_id, invoice_number, sum(accessorial_amount_usd) AS fees
    FROM clean_fee_lines
    GROUP BY ALL
) USING (tracking_id, invoice_number)
WHERE unexplained_usd NOT BETWEEN -0.01 AND 0.01
