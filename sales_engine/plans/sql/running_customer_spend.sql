-- Spend per customer and day, and cumulative spend to date.
WITH d AS (SELECT client_id, jour, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS day_spend FROM bronze_ventes
           WHERE client_id IS NOT NULL AND jour IS NOT NULL GROUP BY client_id, jour)
SELECT client_id, jour, day_spend,
       (sum(try_cast(day_spend AS DECIMAL(18,6))) OVER (PARTITION BY client_id ORDER BY jour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS cumulative_spend
FROM d
