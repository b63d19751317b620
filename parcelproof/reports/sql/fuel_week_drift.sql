WITH both_weeks AS (
    SELECT tracking_id, scan_date, primary_invoice_date, p.fuel_surcharge_pct AS scan_week_pct,
           arg_max(f.fuel_surcharge_pct, week_start_date) AS invoice_week_pct,
           billed_fuel_surcharge_usd, billed_base_rate_usd AS base
    FROM priced_parcels p
    JOIN shipment_billing USING (tracking_id)
    JOIN fuel_index f ON f.carrier_code = p.carrier_code
    WHERE primary_invoice_date BETWEEN week_start_date AND week_end_date
    GROUP BY ALL
)
SELECT * EXCLUDE (base),
       (billed_fuel_surcharge_usd - round(base * scan_week_pct, 2))::DECIMAL(18, 2) AS drift_usd
FROM both_weeks
WHERE base > 0 AND billed_fuel_surcharge_usd = round(base * invoice_week_pct, 2) AND drift_usd > 0
