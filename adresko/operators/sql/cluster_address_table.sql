SELECT id, id_voie, code_insee, code_postal, numero, lon, lat, code_departement FROM adresse
