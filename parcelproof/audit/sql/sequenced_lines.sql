-- Every charge line with its place in the billing order and its invoice's fees.
SELECT l.*,
       row_number() OVER in_billing_order AS billing_sequence,
       ifnull(COLUMNS('(accessorial|fee)_usd$'), 0),
       ifnull(COLUMNS('^is_unauthorized'), false),
       f.unauthorized_accessorial_codes
FROM invoice_lines l
LEFT JOIN invoice_fees f USING (tracking_id, invoice_number)
WINDOW in_billing_order AS (
    PARTITION BY l.tracking_id
    ORDER BY l.invoice_received_at NULLS LAST, l.invoice_date NULLS LAST, l.source_channel,
             l.invoice_number NULLS LAST, l.invoice_line_id
)
