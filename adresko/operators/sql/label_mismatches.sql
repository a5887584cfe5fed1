SELECT id, nom_voie, nom_afnor, trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) AS folded_voie, trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_afnor, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) AS folded_afnor FROM staged WHERE nom_voie IS NOT NULL AND nom_afnor IS NOT NULL AND trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_voie, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')) <> trim(regexp_replace(upper(regexp_replace(strip_accents(replace(replace(replace(replace(nom_afnor, 'Œ', 'OE'), 'œ', 'OE'), 'Æ', 'AE'), 'æ', 'AE')), '\p{M}+', '', 'g')), '[^\p{L}\p{N}]+', ' ', 'g'))
