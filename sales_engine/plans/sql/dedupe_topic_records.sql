-- One record per topic position (broker time as a UTC timestamp without zone).
SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value FROM messages_ventes
