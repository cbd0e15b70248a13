-- Sales per (segment, quantity) and share within the segment.
WITH q AS (SELECT segment, quantite, count(*)::BIGINT AS n_sales FROM bronze_ventes WHERE quantite IS NOT NULL GROUP BY segment, quantite)
SELECT segment, quantite, n_sales, n_sales::DOUBLE / sum(n_sales) OVER (PARTITION BY segment) AS share FROM q
