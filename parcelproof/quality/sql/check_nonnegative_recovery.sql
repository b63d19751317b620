SELECT * EXCLUDE (expected_total_cost_usd, total_variance_usd)
FROM recovery_attribution
WHERE least(*COLUMNS('refund|recover')) < 0
