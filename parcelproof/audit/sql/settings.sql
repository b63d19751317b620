-- The default settings.
SELECT 1.00 AS weight_slack, 0.05 AS rate_slack, 0.25 AS fuel_slack,
       INTERVAL 15 MINUTE AS grace, 'UPS' AS carrier
