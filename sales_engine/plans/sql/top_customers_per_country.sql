-- Top three customers by spend per country (ties broken by id).
WITH s AS (SELECT pays, client_id, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS spend FROM bronze_ventes WHERE pays IS NOT NULL AND client_id IS NOT NULL GROUP BY pays, client_id),
r AS (SELECT *, row_number() OVER (PARTITION BY pays ORDER BY spend DESC, client_id) AS position FROM s)
SELECT pays, client_id, spend, position::INTEGER AS position FROM r WHERE position <= 3
