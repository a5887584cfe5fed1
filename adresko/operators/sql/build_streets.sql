SELECT * FROM streets
