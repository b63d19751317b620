SELECT * EXCLUDE (source_channel, authorization_rule, is_authorized),
       (accessorial_amount_usd - contract_amount_usd)::DECIMAL(18, 2) AS excess_usd
FROM fee_rulings
WHERE is_authorized AND excess_usd > 0
