-- Order lines with product attributes.
SELECT l.*, p.nom AS produit_nom, p.categorie, p.prix FROM lignes_commande l LEFT JOIN produits p ON l.produit_id = p.id
