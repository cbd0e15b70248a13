-- One row per customer and day over distinct usable sales, with the account's own attributes.
WITH sale AS (
  SELECT DISTINCT * EXCLUDE (date_ingestion) FROM bronze_ventes
  WHERE client_id IS NOT NULL AND montant IS NOT NULL AND NOT isnan(montant)
    AND regexp_full_match(jour, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(jour AS DATE) IS NOT NULL
), daily AS (
  SELECT client_id, jour, sum(quantite)::BIGINT AS quantity, sum(montant::DECIMAL(18,6))::DOUBLE AS spend, count(*)::BIGINT AS n
  FROM sale GROUP BY client_id, jour
)
SELECT client_id, nom, pays, segment, jour, quantity, spend, n, spend / n, n >= 2
FROM daily LEFT JOIN comptes_clients ON id = client_id
