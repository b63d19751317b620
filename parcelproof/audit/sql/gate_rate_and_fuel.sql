SELECT tracking_id, contract_base_rate_usd, billed_base_rate_usd,
       (billed_base_rate_usd - contract_base_rate_usd)::DECIMAL(18, 2) AS base_rate_variance_usd,
       (base_rate_variance_usd > (SELECT rate_slack FROM settings)) IS TRUE
           AS is_base_rate_overcharge,
       expected_fuel_surcharge_usd, billed_fuel_surcharge_usd,
       (billed_fuel_surcharge_usd - expected_fuel_surcharge_usd)::DECIMAL(18, 2)
           AS fuel_surcharge_variance_usd,
       (fuel_surcharge_variance_usd > (SELECT fuel_slack FROM settings)) IS TRUE
           AS is_fuel_surcharge_overcharge
FROM priced_parcels LEFT JOIN shipment_billing USING (tracking_id)
