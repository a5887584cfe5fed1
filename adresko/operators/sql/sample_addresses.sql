SELECT * FROM address_rows WHERE id IS NOT NULL AND CAST(('0x' || substr(md5('42' || id), 1, 8)) AS UBIGINT) < 0.01 * 4294967296
