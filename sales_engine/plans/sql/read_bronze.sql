-- Bronze as it is (ingestion time as a UTC timestamp without zone, as Spark returns it).
SELECT vente_id, client_id, produit_id, "timestamp", quantite, montant, client_nom, produit_nom, categorie, pays, segment,
       timezone('UTC', date_ingestion) AS date_ingestion, jour
FROM bronze_ventes
