SELECT id, numero, rep, nom_voie, code_postal, code_insee, nom_commune FROM staged WHERE nom_voie IS NOT NULL AND contains(trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')), trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace('église', 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')))
