-- Share of customers with two or more valid purchase days.
WITH d AS (SELECT client_id, count(DISTINCT CASE WHEN regexp_full_match(jour, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(jour, '%Y-%m-%d')::DATE END) AS n FROM bronze_ventes WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT count(*) FILTER (WHERE n >= 1)::BIGINT AS n_customers, count(*) FILTER (WHERE n >= 2)::BIGINT AS n_repeat,
       CASE WHEN count(*) FILTER (WHERE n >= 1) > 0 THEN (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) FILTER (WHERE n >= 1) END AS rate
FROM d
