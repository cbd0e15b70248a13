-- Rows, first and last ingestion time and ingestion batches per Bronze day key.
SELECT jour, count(*)::BIGINT AS n_rows, timezone('UTC', min(date_ingestion)) AS first_ingested,
       timezone('UTC', max(date_ingestion)) AS last_ingested, count(DISTINCT date_ingestion)::BIGINT AS n_batches
FROM bronze_ventes GROUP BY jour
