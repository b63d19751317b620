SELECT tracking_id, audit_status, COLUMNS('^(expected_total|billed_total_all|total_variance)')
FROM shipment_audit
WHERE total_variance_usd NOT BETWEEN -0.01 AND 0.01 AND audit_status = 'CLEAN'
