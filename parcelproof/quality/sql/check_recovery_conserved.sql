SELECT by_parcel AS shipment_level_recoverable_usd, by_finding AS anomaly_level_recoverable_usd,
       (by_parcel - by_finding)::DECIMAL(18, 2) AS unattributed_usd,
       unattributed_usd BETWEEN -0.01 AND 0.01 AS is_conserved
FROM (SELECT ifnull(sum(total_recoverable_usd), 0)::DECIMAL(18, 2) AS by_parcel FROM shipment_audit)
POSITIONAL JOIN
     (SELECT ifnull(sum(recoverable_usd), 0)::DECIMAL(18, 2) AS by_finding FROM fired_codes)
