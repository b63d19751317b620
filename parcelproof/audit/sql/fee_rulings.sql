SELECT f.* EXCLUDE (charge_line_number, invoice_date), contract_amount_usd, authorization_rule,
       (authorization_rule = 'ALWAYS'
        OR authorization_rule = 'DEST_ADDRESS_TYPE_RESIDENTIAL'
           AND dest_address_type = 'RESIDENTIAL'
        OR authorization_rule = 'DEST_ADDRESS_NOT_CASS_VALIDATED'
           AND NOT is_dest_address_cass_validated) IS TRUE AS is_authorized
FROM clean_fee_lines f
LEFT JOIN accessorial_tariff USING (accessorial_code)
LEFT JOIN parcels USING (tracking_id)
