-- Five most frequent companions of each product in baskets of one customer and day.
WITH item AS (SELECT DISTINCT client_id, jour, produit_id FROM bronze_ventes WHERE client_id IS NOT NULL AND jour IS NOT NULL AND produit_id IS NOT NULL),
pair AS (
  SELECT a.produit_id, b.produit_id AS companion_id, count(*)::BIGINT AS n_baskets
  FROM item a JOIN item b ON a.client_id = b.client_id AND a.jour = b.jour AND a.produit_id <> b.produit_id
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY produit_id ORDER BY n_baskets DESC, companion_id)::INTEGER AS rank FROM pair)
SELECT produit_id, rank, companion_id, n_baskets, n_baskets / (SELECT count(*) FROM item i WHERE i.produit_id = r.produit_id)
FROM ranked r WHERE rank <= 5
