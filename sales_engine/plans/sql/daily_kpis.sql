-- Headline KPIs per Silver day.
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
d AS (SELECT jour, coalesce(sum(try_cast(total_depense AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(total_depense))::DOUBLE, 0.0) AS revenue, sum(nb_achats)::BIGINT AS volume, count(*)::BIGINT AS customer_days,
             count(*) FILTER (WHERE est_client_fidele)::BIGINT AS loyal_days FROM silver GROUP BY jour)
SELECT jour, revenue, volume, CASE WHEN volume > 0 THEN revenue / volume ELSE 0.0 END AS basket, customer_days, loyal_days FROM d
