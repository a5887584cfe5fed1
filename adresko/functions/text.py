"""Text rules for address data, as Spark Column expressions.

Everything here is built from built-in functions, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space around a value: those Python's str.strip removes.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included (no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(trim_ws(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    return _col(c).isNull() | (trim_ws(c) == "")


def _only(t: Column, allowed: str) -> Column:
    """True when every character of ``t`` is one of ``allowed`` (no regex needed)."""
    return F.translate(t, allowed, "") == ""


def digits_to_int(c: Column | str) -> Column:
    """Integer value of text made of the digits 0-9 only, else NULL (also on overflow)."""
    t = _col(c)
    return F.when(_only(t, "0123456789") & (F.length(t) > 0), t.try_cast("int"))


def plain_number_to_double(c: Column | str) -> Column:
    """Double value of a plain decimal number (sign, digits, at most one dot), else NULL.

    'NaN', 'Infinity', '1e2' and '5,42' are not plain numbers and give NULL: only digits,
    a dot and a sign may appear, and the cast itself refuses a misplaced sign, a second
    dot or a lone dot.
    """
    t = _col(c)
    has_digit = F.length(F.translate(t, ".+-", "")) > 0
    return F.when(_only(t, "0123456789.+-") & has_digit, t.try_cast("double"))


def flag_to_bool(c: Column | str) -> Column:
    """'1' is true, '0' is false, anything else is NULL."""
    t = _col(c)
    return F.when(t == "1", F.lit(True)).when(t == "0", F.lit(False))


def parcel_ids(c: Column | str) -> Column:
    """Distinct non-empty trimmed parcel ids of a '|'-separated list, sorted; [] when none."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), "[|]")
    cleaned = F.transform(parts, lambda p: trim_ws(p))
    kept = F.filter(cleaned, lambda p: p != "")
    return F.array_sort(F.array_distinct(kept))


def department_code(code_insee: Column | str) -> Column:
    """Department of a commune code: three characters overseas ('97x', '98x'), else two."""
    c = _col(code_insee)
    return F.when(c.startswith("97") | c.startswith("98"), F.substring(c, 1, 3)).otherwise(
        F.substring(c, 1, 2)
    )


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the base letter their canonical decomposition starts with.

    Built by rule from the Unicode database: every letter of the Latin, Greek and
    Cyrillic blocks whose decomposition is one base character plus combining marks.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0530)) + list(range(0x1E00, 0x2000)):
        ch = chr(cp)
        base = "".join(d for d in unicodedata.normalize("NFD", ch) if not unicodedata.combining(d))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_text(c: Column | str) -> Column:
    """Comparable form of a label.

    Œ/œ and Æ/æ become OE and AE; accents are removed whether composed or decomposed;
    the text is upper-cased; every run of characters that are neither letters nor digits
    becomes one space; the result is trimmed.
    """
    src, dst = _accent_table()
    t = _col(c)
    for lig, rep in (("Œ", "OE"), ("œ", "OE"), ("Æ", "AE"), ("æ", "AE")):
        t = F.replace(t, F.lit(lig), F.lit(rep))
    t = F.translate(t, src, dst)
    t = F.regexp_replace(t, "\\p{M}+", "")
    t = F.upper(t)
    t = F.regexp_replace(t, "[^\\p{L}\\p{N}]+", " ")
    return F.trim(t)


# Street types: the full form, followed by the abbreviations that also stand for it.
STREET_TYPES: list[tuple[str, tuple[str, ...]]] = [
    ("RUE", ("R",)),
    ("GRANDE RUE", ("GDE RUE",)),
    ("AVENUE", ("AV",)),
    ("BOULEVARD", ("BD",)),
    ("CHEMIN", ("CHEM",)),
    ("ROUTE", ("RTE",)),
    ("IMPASSE", ("IMP",)),
    ("ALLEE", ("ALL",)),
    ("PLACE", ("PL",)),
    ("SQUARE", ("SQ",)),
    ("RESIDENCE", ("RES",)),
    ("LOTISSEMENT", ("LOT",)),
    ("HAMEAU", ("HAM",)),
    ("FAUBOURG", ("FG",)),
    ("QUAI", ()),
    ("PASSAGE", ()),
    ("COURS", ()),
    ("RUELLE", ()),
    ("CLOS", ()),
    ("SENTIER", ()),
    ("MONTEE", ()),
    ("VOIE", ()),
    ("BOUCLE", ()),
    ("CITE", ()),
    ("ROND POINT", ()),
    ("LIEU DIT", ()),
]
OTHER_STREET_TYPE = "AUTRE"


def street_type_lookup() -> dict[str, str]:
    """Every spelling (full form or abbreviation) mapped to its full form."""
    out: dict[str, str] = {}
    for full, abbrevs in STREET_TYPES:
        out[full] = full
        for a in abbrevs:
            out[a] = full
    return out


def _max_words() -> int:
    return max(len(k.split(" ")) for k in street_type_lookup())


def street_type_of_folded(folded: Column | str) -> Column:
    """Street type of a folded name: the longest run of leading whole words in the list.

    'AUTRE' when nothing matches or the name is empty; NULL when the name is NULL.
    """
    f = _col(folded)
    lookup = street_type_lookup()
    mapping = F.create_map(*[F.lit(x) for kv in sorted(lookup.items()) for x in kv])
    result = F.lit(None).cast("string")
    # Shorter prefixes first, so that a longer match, applied later, wins.
    for n in range(1, _max_words() + 1):
        prefix = F.regexp_extract(f, "^([^ ]+" + "( [^ ]+)" * (n - 1) + ")( |$)", 1)
        result = F.coalesce(F.try_element_at(mapping, prefix), result)
    return F.when(f.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(result, F.lit(OTHER_STREET_TYPE))
    )


def full_street_name(folded: Column | str) -> Column:
    """A folded street name with the abbreviation of its leading type, if any, written in full."""
    f = _col(folded)
    mapping = F.create_map(*[F.lit(x) for kv in sorted(street_type_lookup().items()) for x in kv])
    name = f
    for n in range(1, _max_words() + 1):  # a longer match, applied later, wins
        prefix = F.regexp_extract(f, "^([^ ]+" + "( [^ ]+)" * (n - 1) + ")( |$)", 1)
        full = F.try_element_at(mapping, prefix)
        name = F.when(full.isNotNull(), F.concat(full, F.substring(f, F.length(prefix) + 1, F.length(f)))).otherwise(name)
    return name


def street_type(nom_voie: Column | str) -> Column:
    """Street type of a street name (folded first)."""
    return street_type_of_folded(fold_text(nom_voie))


# Grammar of an address id: commune, street code, 5-digit number, optional letter suffix.
ADDRESS_ID_PATTERN = "^([0-9A-Z]{5})_([0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(_([A-Za-z]+))?\\z"


def parse_address_id(c: Column | str) -> Column:
    """Struct of (parsed, commune, street_code, number, suffix); parts NULL when unparsed."""
    t = _col(c)
    ok = t.rlike(ADDRESS_ID_PATTERN)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(t, ADDRESS_ID_PATTERN, i))

    return F.struct(
        ok.alias("parsed"),
        part(1).alias("commune"),
        part(2).alias("street_code"),
        part(3).cast("int").alias("number"),
        F.nullif(part(5), F.lit("")).alias("suffix"),
    )


def street_key(id_col: Column | str, code_insee: Column | str) -> Column:
    """Street key: commune code, '_', and the second '_'-separated part of the id."""
    i = _col(id_col)
    second = F.when(F.size(F.split(i, "_")) >= 2, F.split(i, "_").getItem(1))
    return F.concat(_col(code_insee), F.lit("_"), second)
