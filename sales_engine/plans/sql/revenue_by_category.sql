-- Revenue, units and sales per category.
SELECT categorie, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS revenue, sum(quantite)::BIGINT AS units, count(*)::BIGINT AS n_sales FROM bronze_ventes GROUP BY categorie
