-- Names shared by several ids within one segment.
SELECT client_nom, segment, count(DISTINCT client_id)::BIGINT AS n_ids, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS spend
FROM bronze_ventes WHERE client_nom IS NOT NULL AND client_id IS NOT NULL GROUP BY client_nom, segment HAVING count(DISTINCT client_id) >= 2
