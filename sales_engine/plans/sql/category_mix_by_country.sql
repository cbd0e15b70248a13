-- Each category's share of its country's revenue.
WITH m AS (SELECT pays, categorie, coalesce(sum(try_cast(montant AS DECIMAL(18,6))) FILTER (WHERE NOT isnan(montant))::DOUBLE, 0.0) AS revenue FROM bronze_ventes WHERE pays IS NOT NULL GROUP BY pays, categorie)
SELECT pays, categorie, revenue, CASE WHEN (sum(try_cast(revenue AS DECIMAL(18,6))) OVER (PARTITION BY pays))::DOUBLE <> 0 THEN revenue / (sum(try_cast(revenue AS DECIMAL(18,6))) OVER (PARTITION BY pays))::DOUBLE END AS share FROM m
