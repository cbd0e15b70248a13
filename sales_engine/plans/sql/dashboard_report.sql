-- KPI row of the report over the stored Silver, with the top client; no row when empty.
WITH k AS (
  SELECT coalesce(sum(try_cast(total_depense AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(total_depense))::DOUBLE, 0.0) AS revenue,
         coalesce(sum(nb_achats), 0)::BIGINT AS volume, count(*) AS n_rows
  FROM silver_ancien),
b AS (SELECT revenue, volume, CASE WHEN volume > 0 THEN revenue / volume ELSE 0.0 END AS basket, n_rows FROM k),
t AS (SELECT client_nom FROM silver_ancien WHERE total_depense IS NOT NULL AND NOT isnan(total_depense)
      ORDER BY total_depense DESC, client_id, client_nom, pays, segment, jour LIMIT 1)
SELECT revenue, volume, basket, format('{:,.2f}', revenue) || ' €' AS revenue_label, format('{:,.2f}', basket) || ' €' AS basket_label,
       (SELECT client_nom FROM t) AS top_client
FROM b WHERE n_rows > 0
