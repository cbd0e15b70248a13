-- Whether the stored Silver has rows.
SELECT count(*) > 0 AS has_data FROM silver_ancien
