-- Revenue rank of every sold product id.
WITH p AS (SELECT produit_id, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS revenue, sum(quantite)::BIGINT AS units, count(*)::BIGINT AS n_sales
           FROM bronze_ventes WHERE produit_id IS NOT NULL GROUP BY produit_id)
SELECT produit_id, revenue, units, n_sales, (rank() OVER (ORDER BY revenue DESC))::INTEGER AS revenue_rank FROM p
