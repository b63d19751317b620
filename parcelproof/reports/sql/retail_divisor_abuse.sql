SELECT tracking_id, dim_divisor, rating_weight_lbs,
       (sign(package_volume_cuin) * (((200 * abs(package_volume_cuin))::BIGINT + 139) // 278)
           * 0.01)::DECIMAL(14, 2) AS retail_dim_weight_lbs,
       ceil(greatest(retail_dim_weight_lbs, actual_scale_weight_lbs))::INT
           AS retail_rating_weight_lbs,
       billed_weight_lbs, retail_rating_weight_lbs - rating_weight_lbs AS excess_lbs
FROM rated_parcels JOIN shipment_billing USING (tracking_id)
WHERE package_volume_cuin IS NOT NULL AND dim_divisor IS NOT NULL
  AND billed_weight_lbs = retail_rating_weight_lbs AND billed_weight_lbs > rating_weight_lbs
