-- Weekly retention by cohort week of first purchase.
WITH d AS (SELECT DISTINCT client_id, CASE WHEN regexp_full_match(jour, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(jour, '%Y-%m-%d')::DATE END AS day FROM bronze_ventes WHERE client_id IS NOT NULL),
v AS (SELECT * FROM d WHERE day IS NOT NULL),
c AS (SELECT client_id, date_trunc('week', min(day))::DATE AS cohort_week FROM v GROUP BY client_id),
s AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM c GROUP BY cohort_week),
w AS (SELECT DISTINCT client_id, date_trunc('week', day)::DATE AS week FROM v),
a AS (SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::INTEGER AS week_offset, count(*)::BIGINT AS active
      FROM w JOIN c USING (client_id) GROUP BY ALL)
SELECT a.cohort_week, a.week_offset, s.cohort_size, a.active, a.active::DOUBLE / s.cohort_size AS retention FROM a JOIN s USING (cohort_week)
