WITH raw_edi_invoices AS (SELECT DISTINCT * FROM main.raw_edi_invoices)
SELECT date_trunc('week', invoice_date)::DATE AS week_start_date, service_level_billed,
       count() AS line_count, count() FILTER (billed_total_usd < 0) AS credit_count,
       sum(ifnull(billed_base_rate_usd, 0))::DECIMAL(18, 2) AS base_usd,
       sum(ifnull(billed_fuel_surcharge_usd, 0))::DECIMAL(18, 2) AS fuel_usd,
       sum(ifnull(billed_total_usd, 0))::DECIMAL(18, 2) AS billed_usd
FROM ({clean_edi_invoices})
WHERE invoice_date IS NOT NULL
GROUP BY ALL
