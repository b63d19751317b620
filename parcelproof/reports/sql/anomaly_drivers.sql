WITH population AS (
    SELECT tracking_id,
           ['origin_warehouse=' || origin_warehouse, 'service_level=' || service_level,
            'zone=' || zone, 'billable_weight_basis=' || billable_weight_basis,
            'primary_source_channel=' || primary_source_channel] AS terms
    FROM shipment_audit
    WHERE audit_status IN ('CLEAN', 'ANOMALY_DETECTED')
), subsets AS (
    SELECT tracking_id, list_filter(terms, lambda term, i: (mask >> (i - 1)) & 1 = 1) AS chosen
    FROM (SELECT *, unnest(range(1, 32)) AS mask FROM population)
), members AS (
    SELECT tracking_id, array_to_string(chosen, ' & ') AS segment,
           count() OVER (PARTITION BY chosen) AS parcel_count
    FROM subsets
    WHERE len(chosen) <= 3 AND list_count(chosen) = len(chosen)
), flagged AS (
    SELECT tracking_id, anomaly_code, count() OVER (PARTITION BY anomaly_code) AS with_code,
           (SELECT count() FROM population) AS everyone
    FROM fired_codes JOIN population USING (tracking_id)
)
SELECT anomaly_code, segment, parcel_count, count() AS flagged_count,
       flagged_count / parcel_count / (with_code / everyone) AS lift
FROM members JOIN flagged USING (tracking_id)
GROUP BY anomaly_code, segment, parcel_count, with_code, everyone
HAVING parcel_count >= 30 AND flagged_count >= 5
   AND 2 * flagged_count * everyone >= 3 * parcel_count * with_code
