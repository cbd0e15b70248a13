-- Customer-days a rebuild would add, remove or change.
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
j AS (SELECT o.client_id AS oc, o.client_nom AS on_, o.pays AS op, o.segment AS os, o.jour AS oj, o.total_depense AS old_depense, o.nb_achats AS old_achats, o.nb_achats IS NOT NULL AS in_old,
             n.client_id AS nc, n.client_nom AS nn, n.pays AS np, n.segment AS ns, n.jour AS nj, n.total_depense AS new_depense, n.nb_achats AS new_achats, n.nb_achats IS NOT NULL AS in_new
      FROM silver_ancien o FULL OUTER JOIN silver n
        ON o.client_id IS NOT DISTINCT FROM n.client_id AND o.client_nom IS NOT DISTINCT FROM n.client_nom AND o.pays IS NOT DISTINCT FROM n.pays
       AND o.segment IS NOT DISTINCT FROM n.segment AND o.jour IS NOT DISTINCT FROM n.jour)
SELECT CASE WHEN in_new THEN nc ELSE oc END AS client_id, CASE WHEN in_new THEN nn ELSE on_ END AS client_nom,
       CASE WHEN in_new THEN np ELSE op END AS pays, CASE WHEN in_new THEN ns ELSE os END AS segment, CASE WHEN in_new THEN nj ELSE oj END AS jour,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       old_depense, new_depense, old_achats, new_achats
FROM j WHERE NOT (in_old AND in_new AND old_depense IS NOT DISTINCT FROM new_depense AND old_achats IS NOT DISTINCT FROM new_achats)
