SELECT tracking_id, billable_weight_expected_lbs, billed_weight_lbs,
       (billed_weight_lbs - billable_weight_expected_lbs)::DECIMAL(14, 2) AS weight_variance_lbs,
       (weight_variance_lbs > (SELECT weight_slack FROM settings)) IS TRUE AS is_weight_inflation
FROM rated_parcels LEFT JOIN shipment_billing USING (tracking_id)
