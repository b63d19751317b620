-- The tracking ids that have exactly one different scan.
FROM (SELECT DISTINCT * FROM clean_scans)
QUALIFY count(*) OVER (PARTITION BY tracking_id) = 1
