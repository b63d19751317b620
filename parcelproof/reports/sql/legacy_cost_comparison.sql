WITH costs AS (
    SELECT s.carrier_code, s.service_level, billable_weight_basis,
           legacy_expected_cost_usd AS legacy,
           contract_base_rate_usd + expected_fuel_surcharge_usd AS agreed
    FROM parcels s JOIN rated_parcels USING (tracking_id) JOIN priced_parcels USING (tracking_id)
    WHERE has_rate_card_match AND has_fuel_index_match AND legacy IS NOT NULL
)
SELECT carrier_code, service_level, billable_weight_basis, count() AS parcel_count,
       count() FILTER (legacy < agreed) AS underestimated_count,
       sum(legacy)::DECIMAL(18, 2) AS legacy_usd, sum(agreed)::DECIMAL(18, 2) AS contract_usd,
       sum(abs(legacy - agreed))::DECIMAL(18, 2) AS abs_error_usd,
       max(abs(legacy - agreed))::DECIMAL(18, 2) AS max_abs_error_usd
FROM costs
GROUP BY ALL
