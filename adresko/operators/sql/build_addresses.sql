SELECT * FROM adresse
