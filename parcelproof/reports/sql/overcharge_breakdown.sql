-- The card's price for every mix of measured and billed facts, then the way through them that
-- adopts a billed fact only if the card prices it.
WITH mixes AS (
    SELECT tracking_id, unnest(['w', 'z', 'wz', 's', 'ws', 'zs', 'wzs']) AS adopted,
           p.carrier_code, scan_date, rating_weight_lbs, b.billed_weight_lbs, zone, zone_billed,
           service_level, service_level_billed
    FROM rated_parcels p JOIN shipment_billing b USING (tracking_id)
), facts AS (
    SELECT tracking_id, adopted, carrier_code, scan_date,
           ifnull(if('w' IN adopted, ceil(billed_weight_lbs), NULL), rating_weight_lbs) AS pounds,
           ifnull(if('z' IN adopted, zone_billed, NULL), zone) AS zone,
           ifnull(if('s' IN adopted, service_level_billed, NULL), service_level) AS service_level
    FROM mixes
), prices AS (
    SELECT DISTINCT ON (tracking_id, adopted) tracking_id, adopted, contract_base_rate_usd AS rate
    FROM facts JOIN rate_card USING (carrier_code, service_level, zone)
    WHERE pounds BETWEEN weight_tier_min_lbs AND weight_tier_max_lbs
      AND scan_date BETWEEN effective_date AND expiration_date
    ORDER BY effective_date DESC, weight_tier_min_lbs DESC
), price_lists AS (
    SELECT tracking_id, map_from_entries(list((adopted, rate))) AS price FROM prices GROUP BY ALL
), ladder AS (
    SELECT tracking_id, base_rate_variance_usd, contract_base_rate_usd AS p0,
           ifnull(price['w'], p0) AS p1, if(price['w'] IS NULL, '', 'w') AS w,
           ifnull(price[w || 'z'], p1) AS p2, if(price[w || 'z'] IS NULL, '', 'z') AS z,
           ifnull(price[w || z || 's'], p2) AS p3, billed_base_rate_usd AS p4
    FROM gate_rate_and_fuel LEFT JOIN price_lists USING (tracking_id)
    WHERE is_base_rate_overcharge
)
SELECT tracking_id, primary_invoice_number, base_rate_variance_usd,
       (p1 - p0)::DECIMAL(18, 2) AS weight_effect_usd, (p2 - p1)::DECIMAL(18, 2) AS zone_effect_usd,
       (p3 - p2)::DECIMAL(18, 2) AS service_effect_usd,
       (p4 - p3)::DECIMAL(18, 2) AS price_effect_usd
FROM ladder JOIN shipment_billing USING (tracking_id)
