-- Days whose stored Silver purchase count differs from Bronze rows.
WITH b AS (SELECT jour, count(*)::BIGINT AS bronze_rows FROM bronze_ventes GROUP BY jour),
s AS (SELECT jour, sum(nb_achats)::BIGINT AS silver_purchases FROM silver_ancien GROUP BY jour),
j AS (SELECT coalesce(b.jour, s.jour) AS jour, coalesce(bronze_rows, 0)::BIGINT AS bronze_rows, coalesce(silver_purchases, 0)::BIGINT AS silver_purchases
      FROM b FULL OUTER JOIN s ON b.jour IS NOT DISTINCT FROM s.jour)
SELECT jour, bronze_rows, silver_purchases, silver_purchases - bronze_rows AS difference FROM j WHERE silver_purchases <> bronze_rows
