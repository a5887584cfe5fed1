SELECT code_insee, nom_commune FROM communes
