WITH amounts AS (
    SELECT tracking_id, is_sla_delivery_failure AS late,
           ifnull(b.billed_base_rate_usd, 0) + ifnull(b.billed_fuel_surcharge_usd, 0) AS freight,
           greatest(base_rate_variance_usd, 0) AS excess_base,
           greatest(fuel_surcharge_variance_usd, 0) AS excess_fuel,
           ifnull(unauthorized_accessorial_usd, 0) AS bad_fees,
           ifnull(duplicate_billed_amount_usd, 0) AS billed_again,
           ifnull(billed_total_all_lines_usd, 0) AS billed,
           ifnull(contract_base_rate_usd, 0) + ifnull(expected_fuel_surcharge_usd, 0)
               + ifnull(authorized_accessorial_usd, 0) AS due
    FROM gate_rate_and_fuel
    JOIN gate_late_delivery USING (tracking_id)
    LEFT JOIN shipment_billing b USING (tracking_id)
)
SELECT tracking_id,
       if(late, freight, 0)::DECIMAL(18, 2) AS gsr_refund_usd,
       if(late, 0, excess_base)::DECIMAL(18, 2) AS base_rate_recovery_usd,
       if(late, 0, excess_fuel)::DECIMAL(18, 2) AS fuel_recovery_usd,
       bad_fees::DECIMAL(18, 2) AS accessorial_recovery_usd,
       billed_again::DECIMAL(18, 2) AS duplicate_recovery_usd,
       (if(late, freight, excess_base + excess_fuel) + bad_fees + billed_again)::DECIMAL(18, 2)
           AS total_recoverable_usd,
       due::DECIMAL(18, 2) AS expected_total_cost_usd,
       (billed - due)::DECIMAL(18, 2) AS total_variance_usd
FROM amounts
