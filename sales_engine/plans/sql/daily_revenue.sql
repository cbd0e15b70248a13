-- Revenue, sales and distinct customers per non-null day key.
SELECT jour, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS revenue, count(*)::BIGINT AS n_sales, count(DISTINCT client_id)::BIGINT AS n_customers
FROM bronze_ventes WHERE jour IS NOT NULL GROUP BY jour
