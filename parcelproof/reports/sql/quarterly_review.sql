SELECT (3 - bit_count(grouping(scan_quarter, carrier_code, origin_warehouse)))::INT AS depth,
       scan_quarter, carrier_code, origin_warehouse, count() AS parcel_count,
       count() FILTER (audit_status = 'ANOMALY_DETECTED') AS anomalous_count,
       count(DISTINCT primary_invoice_number) AS invoice_count,
       ifnull(sum(billed_total_all_lines_usd), 0)::DECIMAL(18, 2) AS billed_usd,
       ifnull(sum(expected_total_cost_usd), 0)::DECIMAL(18, 2) AS expected_usd,
       ifnull(sum(total_recoverable_usd), 0)::DECIMAL(18, 2) AS recoverable_usd,
       ifnull(sum(total_recoverable_usd) FILTER (dispute_priority = 'P3_AGGREGATE_FOR_QBR'), 0)
           ::DECIMAL(18, 2) AS small_claims_usd
FROM (SELECT *, date_trunc('quarter', scan_date)::DATE AS scan_quarter FROM shipment_audit)
GROUP BY ROLLUP (scan_quarter, carrier_code, origin_warehouse)
