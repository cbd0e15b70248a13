-- The report's figures over the Silver of every date from the first to the last ingestion.
WITH dated AS (SELECT *, date_ingestion::TIMESTAMP::DATE AS added FROM bronze_ventes),
days AS (SELECT unnest(generate_series((SELECT min(added) FROM dated)::TIMESTAMP, (SELECT max(added) FROM dated)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS as_of),
silver AS (
  SELECT as_of, client_id, client_nom, pays, segment, jour, count(*) AS nb_achats,
         CASE WHEN count(*) FILTER (WHERE isnan(montant)) > 0 THEN NULL
              ELSE sum(try_cast(montant AS DECIMAL(18,6)))::DOUBLE END AS spend
  FROM dated JOIN days ON added <= as_of
  GROUP BY ALL),
kpis AS (
  SELECT as_of, coalesce(sum(try_cast(spend AS DECIMAL(18,6)))::DOUBLE, 0.0) AS revenue, sum(nb_achats)::BIGINT AS volume, max(spend) AS top
  FROM silver GROUP BY as_of)
SELECT k.as_of, k.revenue, k.volume, k.revenue / k.volume AS basket,
       (SELECT min(client_nom) FROM silver s WHERE s.as_of = k.as_of AND s.spend = k.top) AS top_client
FROM kpis k
