WITH weekly AS (
    SELECT origin_warehouse, date_trunc('week', scan_date)::DATE AS week_start_date,
           count() AS parcel_count, count() FILTER (is_weight_inflation) AS inflated_count,
           sum(if(is_weight_inflation, weight_variance_lbs, 0))::DECIMAL(18, 2) AS inflated_lbs,
           avg(weight_variance_lbs) AS mean_variance_lbs
    FROM gate_weight JOIN parcels USING (tracking_id)
    WHERE weight_variance_lbs IS NOT NULL AND scan_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, sum(recent.inflated_count) / sum(recent.parcel_count) AS trailing_inflated_share
FROM weekly this
JOIN weekly recent ON this.origin_warehouse IS NOT DISTINCT FROM recent.origin_warehouse
WHERE this.week_start_date - recent.week_start_date BETWEEN 0 AND 21
GROUP BY ALL
