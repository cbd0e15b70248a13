-- Lifetime spend, sales and active days per customer id.
SELECT client_id, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS spend, count(*)::BIGINT AS n_sales, count(DISTINCT jour)::BIGINT AS n_days, min(jour) AS first_jour, max(jour) AS last_jour
FROM bronze_ventes WHERE client_id IS NOT NULL GROUP BY client_id
