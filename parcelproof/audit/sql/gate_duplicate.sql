SELECT tracking_id, COLUMNS('_count$'),
       (1 < distinct_invoice_number_count OR 1 < distinct_source_channel_count) IS TRUE
           AS is_duplicate_billing_collision,
       ifnull(duplicate_billed_amount_usd, 0) AS duplicate_billed_amount_usd
FROM parcels LEFT JOIN shipment_billing USING (tracking_id)
