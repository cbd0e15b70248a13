-- Customers with several name/country/segment variants.
WITH v AS (SELECT DISTINCT client_id, jour, client_nom, pays, segment FROM bronze_ventes WHERE client_id IS NOT NULL),
n AS (SELECT client_id, count(*)::BIGINT AS n_variants FROM (SELECT DISTINCT client_id, client_nom, pays, segment FROM v) GROUP BY client_id),
s AS (SELECT client_id, count(*) FILTER (WHERE k >= 2)::BIGINT AS split_days FROM (SELECT client_id, jour, count(*) AS k FROM v GROUP BY client_id, jour) GROUP BY client_id)
SELECT client_id, n_variants, split_days FROM n JOIN s USING (client_id) WHERE n_variants > 1
