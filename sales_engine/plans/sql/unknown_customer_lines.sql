-- Order lines of customer ids missing from the accounts.
SELECT client_id, count(*)::BIGINT AS n_lines, min(sold_at) AS first_sold, max(sold_at) AS last_sold FROM lignes_commande l
WHERE NOT EXISTS (SELECT 1 FROM comptes_clients c WHERE c.id = l.client_id) GROUP BY client_id
