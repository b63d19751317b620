SELECT concat('PORTAL-', p.portal_record_id) AS invoice_line_id,
       upper(replace(p.tracking_id, ' ', '')) AS tracking_id,
       upper(trim(p.invoice_number, ' ')) AS invoice_number,
       'PORTAL_PDF_AI' AS source_channel,
       ifnull(upper(trim(p.carrier_name, ' ')), (SELECT carrier FROM settings)) AS carrier_code,
       upper(trim(p.service_level_billed, ' ')) AS service_level_billed,
       p.zone_billed, trim(p.dest_zip, ' ') AS dest_zip, p.billed_weight AS billed_weight_lbs,
       p.base_charge AS billed_base_rate_usd, p.fuel_surcharge AS billed_fuel_surcharge_usd,
       p.grand_total AS billed_total_usd, p.invoice_date, p.delivery_timestamp,
       p.extraction_timestamp AS invoice_received_at
FROM raw_portal_invoices p
WHERE p.tracking_id IS NOT NULL
