SELECT tracking_id, service_level, service_level_billed,
       (service_level != service_level_billed) IS TRUE AS is_service_level_mismatch,
       zone, zone_billed, (zone != zone_billed) IS TRUE AS is_zone_mismatch
FROM rated_parcels LEFT JOIN shipment_billing USING (tracking_id)
