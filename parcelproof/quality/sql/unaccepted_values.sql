SELECT *, count() AS record_count
FROM (
    SELECT 'clean_scans', 'service_level', service_level FROM clean_scans
    WHERE service_level NOT IN ('GROUND', 'SECOND_DAY_AIR', 'NEXT_DAY_AIR')
    UNION ALL
    SELECT 'clean_scans', 'dest_address_type', dest_address_type FROM clean_scans
    WHERE dest_address_type NOT IN ('COMMERCIAL', 'RESIDENTIAL')
    UNION ALL
    SELECT 'accessorial_tariff', 'authorization_rule', authorization_rule FROM accessorial_tariff
    WHERE authorization_rule
        NOT IN ('ALWAYS', 'DEST_ADDRESS_TYPE_RESIDENTIAL', 'DEST_ADDRESS_NOT_CASS_VALIDATED')
) strays(relation, column_name, found_value)
GROUP BY ALL
