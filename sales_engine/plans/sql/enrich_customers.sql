-- Order lines with customer attributes.
SELECT l.*, c.nom AS client_nom, c.pays, c.segment FROM lignes_commande l LEFT JOIN comptes_clients c ON l.client_id = c.id
