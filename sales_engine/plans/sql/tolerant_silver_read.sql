-- The stored Silver as it is.
SELECT * FROM silver_ancien
