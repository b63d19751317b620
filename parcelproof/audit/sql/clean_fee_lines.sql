SELECT trim(f.accessorial_charge_id, ' ') AS accessorial_charge_id,
       upper(replace(f.tracking_id, ' ', '')) AS tracking_id,
       upper(trim(COLUMNS(['invoice_number', 'source_channel']), ' ')),
       f.charge_line_number, upper(trim(f.accessorial_code, ' ')) AS accessorial_code,
       f.accessorial_amount AS accessorial_amount_usd, f.invoice_date
FROM raw_accessorial_charges f
WHERE f.tracking_id IS NOT NULL
