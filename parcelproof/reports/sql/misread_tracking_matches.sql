-- Two ids are one edit apart if they are equal once a character is cut from either, or from the
-- same place in both.
WITH unknown_cuts AS (
    SELECT *, id[:place - 1] || id[place + 1:] AS rest
    FROM (
        SELECT tracking_id AS id, unnest(generate_series(1, length(tracking_id))) AS place
        FROM clean_portal_invoices ANTI JOIN clean_scans USING (tracking_id)
    )
), known_cuts AS (
    SELECT *, id[:place - 1] || id[place + 1:] AS rest
    FROM (
        SELECT tracking_id AS id, unnest(generate_series(1, length(tracking_id))) AS place
        FROM parcels
    )
), pairs AS (
    SELECT u.id AS billed, k.id AS meant FROM unknown_cuts u JOIN known_cuts k USING (place, rest)
    UNION SELECT u.id, k.id FROM unknown_cuts u JOIN known_cuts k ON u.rest = k.id
    UNION SELECT u.id, k.id FROM unknown_cuts u JOIN known_cuts k ON u.id = k.rest
)
SELECT invoice_line_id, meant AS tracking_id, billed AS billed_tracking_id,
       count() OVER (PARTITION BY invoice_line_id) AS candidate_count, billed_total_usd
FROM clean_portal_invoices l JOIN pairs ON l.tracking_id = billed
