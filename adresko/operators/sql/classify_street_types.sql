SELECT nom_voie, trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) AS folded, CASE WHEN trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) IS NULL THEN NULL ELSE coalesce(CASE regexp_extract(trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')), '^([^ ]+ [^ ]+)( |$)', 1) WHEN 'GDE RUE' THEN 'GRANDE RUE' WHEN 'GRANDE RUE' THEN 'GRANDE RUE' WHEN 'LIEU DIT' THEN 'LIEU DIT' WHEN 'ROND POINT' THEN 'ROND POINT' END, CASE regexp_extract(trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')), '^([^ ]+)( |$)', 1) WHEN 'ALL' THEN 'ALLEE' WHEN 'ALLEE' THEN 'ALLEE' WHEN 'AV' THEN 'AVENUE' WHEN 'AVENUE' THEN 'AVENUE' WHEN 'BD' THEN 'BOULEVARD' WHEN 'BOUCLE' THEN 'BOUCLE' WHEN 'BOULEVARD' THEN 'BOULEVARD' WHEN 'CHEM' THEN 'CHEMIN' WHEN 'CHEMIN' THEN 'CHEMIN' WHEN 'CITE' THEN 'CITE' WHEN 'CLOS' THEN 'CLOS' WHEN 'COURS' THEN 'COURS' WHEN 'FAUBOURG' THEN 'FAUBOURG' WHEN 'FG' THEN 'FAUBOURG' WHEN 'HAM' THEN 'HAMEAU' WHEN 'HAMEAU' THEN 'HAMEAU' WHEN 'IMP' THEN 'IMPASSE' WHEN 'IMPASSE' THEN 'IMPASSE' WHEN 'LOT' THEN 'LOTISSEMENT' WHEN 'LOTISSEMENT' THEN 'LOTISSEMENT' WHEN 'MONTEE' THEN 'MONTEE' WHEN 'PASSAGE' THEN 'PASSAGE' WHEN 'PL' THEN 'PLACE' WHEN 'PLACE' THEN 'PLACE' WHEN 'QUAI' THEN 'QUAI' WHEN 'R' THEN 'RUE' WHEN 'RES' THEN 'RESIDENCE' WHEN 'RESIDENCE' THEN 'RESIDENCE' WHEN 'ROUTE' THEN 'ROUTE' WHEN 'RTE' THEN 'ROUTE' WHEN 'RUE' THEN 'RUE' WHEN 'RUELLE' THEN 'RUELLE' WHEN 'SENTIER' THEN 'SENTIER' WHEN 'SQ' THEN 'SQUARE' WHEN 'SQUARE' THEN 'SQUARE' WHEN 'VOIE' THEN 'VOIE' END, 'AUTRE') END AS type_voie FROM (SELECT DISTINCT nom_voie FROM staged WHERE nom_voie IS NOT NULL)
