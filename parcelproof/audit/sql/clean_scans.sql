SELECT trim(s.package_id, ' ') AS package_id,
       upper(replace(s.tracking_id, ' ', '')) AS tracking_id,
       ifnull(upper(trim(s.carrier_code, ' ')), (SELECT carrier FROM settings)) AS carrier_code,
       upper(trim(s.service_level, ' ')) AS service_level,
       round(s.actual_scale_weight, 2)::DECIMAL(10, 2) AS actual_scale_weight_lbs,
       round(COLUMNS('^package_.*_in$'), 2)::DECIMAL(10, 2),
       round(s.package_length_in::DECIMAL(20, 3) * s.package_width_in * s.package_height_in, 2)
           ::DECIMAL(14, 2) AS package_volume_cuin,
       upper(trim(s.origin_warehouse, ' ')) AS origin_warehouse,
       trim(s.origin_zip, ' ') AS origin_zip, trim(s.origin_zip, ' ')[:3] AS origin_zip3,
       trim(s.dest_zip, ' ') AS dest_zip, trim(s.dest_zip, ' ')[:3] AS dest_zip3,
       upper(trim(s.dest_address_type, ' ')) AS dest_address_type,
       s.dest_address_cass_validated IS TRUE AS is_dest_address_cass_validated,
       s.scan_timestamp, s.scan_timestamp::DATE AS scan_date, s.dock_departure_timestamp,
       s.expected_cost AS legacy_expected_cost_usd
FROM raw_package_scans s
WHERE s.tracking_id IS NOT NULL
