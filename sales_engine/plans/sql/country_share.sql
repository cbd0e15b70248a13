-- Each country's share of the spend over non-null countries.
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
c AS (SELECT pays, coalesce(sum(try_cast(total_depense AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(total_depense))::DOUBLE, 0.0) AS total_depense FROM silver WHERE pays IS NOT NULL GROUP BY pays)
SELECT pays, total_depense, CASE WHEN (SELECT sum(try_cast(total_depense AS DECIMAL(18,6)))::DOUBLE FROM c) <> 0 THEN total_depense / (SELECT sum(try_cast(total_depense AS DECIMAL(18,6)))::DOUBLE FROM c) END AS share FROM c
