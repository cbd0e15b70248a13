-- Bronze sales of product ids missing from the catalogue.
SELECT produit_id, count(*)::BIGINT AS n_rows, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS revenue FROM bronze_ventes b
WHERE produit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM produits p WHERE p.id = b.produit_id) GROUP BY produit_id
