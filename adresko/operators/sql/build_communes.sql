SELECT * FROM communes
