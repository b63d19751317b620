SELECT tracking_id, audit_status, origin_warehouse,
       (row_number() OVER (stratum ORDER BY sha256('review:' || tracking_id)))::INT AS sample_rank,
       count() OVER stratum AS stratum_count,
       stratum_count / least(stratum_count, 25) AS sample_weight, total_recoverable_usd
FROM shipment_audit
WINDOW stratum AS (PARTITION BY audit_status, origin_warehouse)
QUALIFY sample_rank <= 25
