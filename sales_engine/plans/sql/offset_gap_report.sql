-- Offsets, missing offsets and gap runs per topic partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages_ventes),
e AS (SELECT topic, "partition", count(*) - 1 AS n_gaps FROM o a
      WHERE NOT EXISTS (SELECT 1 FROM o b WHERE b.topic = a.topic AND b."partition" = a."partition" AND b."offset" = a."offset" + 1)
      GROUP BY topic, "partition"),
s AS (SELECT topic, "partition", count(*)::BIGINT AS n_records, count(DISTINCT "offset")::BIGINT AS n_offsets, min("offset") AS min_offset, max("offset") AS max_offset
      FROM messages_ventes GROUP BY topic, "partition")
SELECT s.topic, s."partition", n_records, n_offsets, min_offset, max_offset, max_offset - min_offset + 1 - n_offsets AS missing, coalesce(n_gaps, 0)::BIGINT AS n_gaps
FROM s LEFT JOIN e USING (topic, "partition")
