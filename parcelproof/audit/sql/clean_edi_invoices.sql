SELECT trim(e.edi_record_id, ' ') AS invoice_line_id,
       upper(replace(e.tracking_id, ' ', '')) AS tracking_id,
       upper(trim(e.carrier_invoice_id, ' ')) AS invoice_number,
       'UPS_EDI' AS source_channel, (SELECT carrier FROM settings) AS carrier_code,
       upper(trim(e.service_level_billed, ' ')) AS service_level_billed,
       e.zone_billed, trim(e.dest_zip, ' ') AS dest_zip, e.billed_weight AS billed_weight_lbs,
       e.base_rate AS billed_base_rate_usd, e.fuel_surcharge AS billed_fuel_surcharge_usd,
       e.total_billed_amount AS billed_total_usd, e.invoice_date, e.delivery_timestamp,
       e.invoice_date::TIMESTAMP AS invoice_received_at
FROM raw_edi_invoices e
WHERE e.tracking_id IS NOT NULL
