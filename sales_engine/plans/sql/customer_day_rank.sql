-- Rank of each customer-day within its day by numeric spend.
WITH silver AS (
  SELECT client_id, client_nom, pays, segment, jour,
         sum(quantite)::BIGINT AS total_quantite,
         CASE WHEN count(*) FILTER (WHERE montant IS NOT NULL AND (isnan(montant) OR isinf(montant) OR abs(montant) >= 1e12)) > 0
              THEN sum(montant) ELSE sum(try_cast(montant AS DECIMAL(18,6)))::DOUBLE END AS total_depense,
         count(*)::BIGINT AS nb_achats,
         CASE WHEN count(montant) > 0 THEN
              (CASE WHEN count(*) FILTER (WHERE montant IS NOT NULL AND (isnan(montant) OR isinf(montant) OR abs(montant) >= 1e12)) > 0
                    THEN sum(montant) ELSE sum(try_cast(montant AS DECIMAL(18,6)))::DOUBLE END) / count(montant) END AS panier_moyen,
         count(*) >= 2 AS est_client_fidele
  FROM bronze_ventes
  GROUP BY client_id, client_nom, pays, segment, jour
),
r AS (SELECT *, CASE WHEN isnan(total_depense) THEN NULL ELSE total_depense END AS s FROM silver)
SELECT client_id, client_nom, pays, segment, jour, total_depense,
       CASE WHEN s IS NOT NULL THEN (rank() OVER (PARTITION BY jour ORDER BY s DESC NULLS LAST))::INTEGER END AS day_rank
FROM r
