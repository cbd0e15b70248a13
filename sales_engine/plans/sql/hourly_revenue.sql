-- Revenue and sales per valid sale hour.
WITH h AS (SELECT CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}')
                        AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
                        AND substr(timestamp, 12, 2)::INTEGER <= 23 THEN substr(timestamp, 1, 13) END AS hour, montant FROM bronze_ventes)
SELECT hour, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS revenue, count(*)::BIGINT AS n_sales FROM h WHERE hour IS NOT NULL GROUP BY hour
