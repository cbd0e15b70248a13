-- Gaps in days between consecutive valid purchase days per customer.
WITH d AS (SELECT DISTINCT client_id, CASE WHEN regexp_full_match(jour, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(jour, '%Y-%m-%d')::DATE END AS day FROM bronze_ventes WHERE client_id IS NOT NULL),
g AS (SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d WHERE day IS NOT NULL)
SELECT client_id, count(*)::BIGINT AS n_days, avg(gap)::DOUBLE AS mean_gap, max(gap)::INTEGER AS max_gap FROM g GROUP BY client_id
