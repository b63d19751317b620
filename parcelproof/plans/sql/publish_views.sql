FROM (
    SELECT 'clean_scans', 'staging', count(), count(DISTINCT tracking_id), 20
    FROM clean_scans
    UNION ALL
    SELECT 'clean_edi_invoices', 'staging', count(), count(DISTINCT tracking_id), 15
    FROM clean_edi_invoices
    UNION ALL
    SELECT 'clean_portal_invoices', 'staging', count(), count(DISTINCT tracking_id), 15
    FROM clean_portal_invoices
    UNION ALL
    SELECT 'invoice_lines', 'staging', count(), count(DISTINCT tracking_id), 15
    FROM invoice_lines
    UNION ALL
    SELECT 'clean_fee_lines', 'staging', count(), count(DISTINCT tracking_id), 8
    FROM clean_fee_lines
    UNION ALL
    SELECT 'rated_parcels', 'intermediate', count(), count(DISTINCT tracking_id), 29
    FROM rated_parcels
    UNION ALL
    SELECT 'priced_parcels', 'intermediate', count(), count(DISTINCT tracking_id), 15
    FROM priced_parcels
    UNION ALL
    SELECT 'invoice_fees', 'intermediate', count(), count(DISTINCT tracking_id), 11
    FROM invoice_fees
    UNION ALL
    SELECT 'shipment_billing', 'intermediate', count(), count(DISTINCT tracking_id), 30
    FROM shipment_billing
) views(view_name, layer, row_count, tracking_id_count, column_count)
