SELECT tracking_id, count() AS scan_count, count(DISTINCT scan) AS version_count,
       count(DISTINCT package_id) AS package_count,
       min(scan_timestamp) AS first_scan_timestamp, max(scan_timestamp) AS last_scan_timestamp,
       min(actual_scale_weight_lbs) AS min_weight_lbs,
       max(actual_scale_weight_lbs) AS max_weight_lbs
FROM clean_scans scan
GROUP BY ALL
HAVING version_count > 1
