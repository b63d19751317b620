WITH credit_lines AS (
    SELECT tracking_id, if(min(billing_sequence) > 1, -min(billed_total_usd), 0) AS paid,
           -sum(billed_total_usd) FILTER (billing_sequence > 1) AS sent
    FROM sequenced_lines
    WHERE billed_total_usd < 0
    GROUP BY tracking_id, source_channel, invoice_line_id
), credits AS (
    SELECT tracking_id, sum(paid) AS paid, sum(sent) AS sent FROM credit_lines GROUP BY ALL
), claims AS (
    SELECT tracking_id, sum(recoverable_usd) AS claimed,
           bool_or(anomaly_code = 'DUPLICATE_BILLING_COLLISION') AS nets_credits
    FROM fired_codes
    GROUP BY ALL
)
SELECT tracking_id, primary_invoice_number, ifnull(paid, 0)::DECIMAL(18, 2) AS credited_usd,
       (claimed + if(nets_credits AND billed_total_usd IS NOT NULL, ifnull(sent, 0), 0))
           ::DECIMAL(18, 2) AS overcharged_usd,
       (overcharged_usd - credited_usd)::DECIMAL(18, 2) AS open_usd,
       if(open_usd <= 0, 'SETTLED', if(credited_usd > 0, 'PARTLY_CREDITED', 'OPEN')) AS settlement
FROM claims JOIN shipment_billing USING (tracking_id) LEFT JOIN credits USING (tracking_id)
WHERE overcharged_usd > 0
