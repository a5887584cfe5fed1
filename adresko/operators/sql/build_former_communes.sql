SELECT * FROM former_communes
