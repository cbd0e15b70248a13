-- Every country on every date of the calendar, compared with its 7 dates before.
WITH sale AS (
  SELECT pays, try_cast(jour AS DATE) AS day, montant FROM bronze_ventes
  WHERE regexp_full_match(jour, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(jour AS DATE) IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sale),
country AS (SELECT DISTINCT pays FROM sale WHERE pays IS NOT NULL),
daily AS (
  SELECT c.pays, d.day, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS revenue
  FROM country c CROSS JOIN calendar d LEFT JOIN sale s ON s.pays = c.pays AND s.day = d.day
  GROUP BY c.pays, d.day
),
compared AS (
  SELECT *, min(revenue) OVER week AS low, max(revenue) OVER week AS high, count(*) OVER week AS n
  FROM daily WINDOW week AS (PARTITION BY pays ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT pays, day, revenue, low, high, CASE WHEN high > 0 AND revenue > 2 * high THEN 'high' ELSE 'low' END
FROM compared WHERE n = 7 AND (high > 0 AND revenue > 2 * high OR revenue < low / 2)
