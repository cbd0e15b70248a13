-- Bronze rows per day-key anomaly.
WITH r AS (SELECT CASE WHEN timestamp IS NULL THEN 'null_time'
                       WHEN NOT regexp_full_match(substr(timestamp, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_day'
                       WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN 'zone_suffix' END AS reason FROM bronze_ventes)
SELECT reason, count(*)::BIGINT AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY reason
