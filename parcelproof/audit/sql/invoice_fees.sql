WITH marked AS (
    SELECT *, accessorial_amount_usd AS usd, NOT is_authorized AS refused,
           refused AND accessorial_code = 'RESIDENTIAL' AS home,
           refused AND accessorial_code = 'ADDRESS_CORRECTION' AS fix
    FROM fee_rulings
)
SELECT tracking_id, invoice_number, count() AS accessorial_line_count,
       sum(usd)::DECIMAL(18, 2) AS billed_accessorial_usd,
       sum(if(refused, 0, usd))::DECIMAL(18, 2) AS authorized_accessorial_usd,
       sum(if(refused, usd, 0))::DECIMAL(18, 2) AS unauthorized_accessorial_usd,
       max(home) AS is_unauthorized_residential_fee,
       sum(if(home, usd, 0))::DECIMAL(18, 2) AS unauthorized_residential_fee_usd,
       max(fix) AS is_unauthorized_address_correction_fee,
       sum(if(fix, usd, 0))::DECIMAL(18, 2) AS unauthorized_address_correction_fee_usd,
       listagg(DISTINCT accessorial_code, ' | ' ORDER BY accessorial_code) FILTER (refused)
           AS unauthorized_accessorial_codes
FROM marked
GROUP BY ALL
