-- Customers whose first valid purchase day is each day.
WITH d AS (SELECT client_id, min(CASE WHEN regexp_full_match(jour, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(jour, '%Y-%m-%d')::DATE END) AS first_day FROM bronze_ventes WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT first_day, count(*)::BIGINT AS n_new FROM d WHERE first_day IS NOT NULL GROUP BY first_day
