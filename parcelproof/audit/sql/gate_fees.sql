WITH amounts AS (
    SELECT *, ifnull(unauthorized_residential_fee_usd, 0) AS home,
           ifnull(unauthorized_address_correction_fee_usd, 0) AS fix,
           (ifnull(unauthorized_accessorial_usd, 0) - home - fix)::DECIMAL(18, 2) AS rest
    FROM parcels LEFT JOIN shipment_billing USING (tracking_id)
)
SELECT tracking_id,
       is_unauthorized_residential_fee IS TRUE AS is_unauthorized_residential_fee,
       home AS unauthorized_residential_fee_usd,
       is_unauthorized_address_correction_fee IS TRUE AS is_unauthorized_address_correction_fee,
       fix AS unauthorized_address_correction_fee_usd,
       rest > 0 AS is_unauthorized_other_accessorial, rest AS unauthorized_other_accessorial_usd
FROM amounts
