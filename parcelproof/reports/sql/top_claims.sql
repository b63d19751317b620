SELECT origin_warehouse, anomaly_code,
       (row_number() OVER (claims ORDER BY recoverable_usd DESC, tracking_id))::INT AS claim_rank,
       tracking_id, primary_invoice_number, recoverable_usd,
       (sum(recoverable_usd) OVER claims)::DECIMAL(18, 2) AS group_recoverable_usd
FROM finding_facts
WHERE recoverable_usd > 0
WINDOW claims AS (PARTITION BY origin_warehouse, anomaly_code)
QUALIFY claim_rank <= 20
