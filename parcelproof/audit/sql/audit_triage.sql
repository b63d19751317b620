WITH codes AS (
    SELECT tracking_id, listagg(anomaly_code, ' | ' ORDER BY place) AS listed, count() AS fired
    FROM fired_codes
    GROUP BY ALL
), facts AS (
    SELECT *, tracking_id IN (SELECT tracking_id FROM invoice_lines) AS billed,
           has_rate_card_match AS rated, total_recoverable_usd AS usd
    FROM priced_parcels NATURAL JOIN recovery_attribution LEFT JOIN codes USING (tracking_id)
)
SELECT tracking_id, billed AS has_carrier_invoice, ifnull(listed, '') AS anomaly_codes,
       ifnull(fired, 0)::INT AS anomaly_count,
       CASE
           WHEN NOT billed THEN 'AWAITING_INVOICE'
           WHEN NOT rated THEN 'UNRATEABLE_NO_TARIFF_MATCH'
           WHEN anomaly_count > 0 THEN 'ANOMALY_DETECTED'
           ELSE 'CLEAN'
       END AS audit_status,
       CASE
           WHEN NOT (billed AND rated) THEN 'REVIEW'
           WHEN audit_status = 'CLEAN' THEN 'NONE'
           WHEN usd >= 25 THEN 'P1_FILE_IMMEDIATELY'
           WHEN usd >= 10 THEN 'P2_FILE_WEEKLY_BATCH'
           WHEN usd > 0 THEN 'P3_AGGREGATE_FOR_QBR'
           ELSE 'P4_NO_COST_VARIANCE'
       END AS dispute_priority
FROM facts
