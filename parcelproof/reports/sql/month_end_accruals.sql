SELECT month_end_date, carrier_code,
       ['0-30', '31-60', '61-90', '91+'][least(4, 1 + (month_end_date - scan_date - 1) // 30)]
           AS age_band,
       count() AS parcel_count, count() FILTER (NOT has_rate_card_match) AS unrated_count,
       sum(ifnull(contract_base_rate_usd, 0) + ifnull(expected_fuel_surcharge_usd, 0))
           ::DECIMAL(18, 2) AS accrued_usd
FROM priced_parcels p
JOIN (SELECT DISTINCT last_day(scan_date) AS month_end_date FROM parcels)
    ON scan_date <= month_end_date
WHERE NOT EXISTS (
    FROM invoice_lines l
    WHERE l.tracking_id = p.tracking_id AND invoice_received_at::DATE <= month_end_date
)
GROUP BY ALL
