-- Silver by spend in whole cents, highest first, with each row's position and its page of 100.
WITH silver AS (
  SELECT client_id, client_nom, pays, segment, jour,
         sum(quantite)::BIGINT AS total_quantite,
         CASE WHEN count(*) FILTER (WHERE isnan(montant)) > 0 THEN sum(montant) ELSE sum(try_cast(montant AS DECIMAL(18,6)))::DOUBLE END AS total_depense,
         count(*)::BIGINT AS nb_achats,
         CASE WHEN count(montant) > 0 THEN total_depense / count(montant) END AS panier_moyen,
         count(*) >= 2 AS est_client_fidele
  FROM bronze_ventes GROUP BY client_id, client_nom, pays, segment, jour),
placed AS (
  SELECT *, row_number() OVER (ORDER BY CASE WHEN NOT isnan(total_depense) THEN round(total_depense, 2) END DESC NULLS LAST,
                                        client_id NULLS LAST, jour NULLS LAST, client_nom NULLS LAST, pays NULLS LAST, segment NULLS LAST) AS position
  FROM silver)
SELECT *, ((position + 99) // 100)::BIGINT AS page FROM placed
