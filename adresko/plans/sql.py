"""The registry as SQL: tables and the flat view as temporary views, the text rules as
SQL functions, and parameterised lookups as SQL table functions.

SQL callers get the same rules as the DataFrame jobs: the functions are SQL-bodied, so
Catalyst inlines them into the query plan like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from adresko.functions.text import OTHER_STREET_TYPE, _accent_table, street_type_lookup
from adresko.operators.model import Registry, denormalize


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fold_sql(arg: str) -> str:
    """SQL text of the folding rule applied to ``arg``."""
    src, dst = _accent_table()
    t = arg
    for lig, rep in (("Œ", "OE"), ("œ", "OE"), ("Æ", "AE"), ("æ", "AE")):
        t = f"replace({t}, '{lig}', '{rep}')"
    t = f"translate({t}, {_sql_string(src)}, {_sql_string(dst)})"
    t = f"regexp_replace({t}, '\\\\p{{M}}+', '')"
    t = f"upper({t})"
    t = f"regexp_replace({t}, '[^\\\\p{{L}}\\\\p{{N}}]+', ' ')"
    return f"trim({t})"


def street_type_sql(arg: str) -> str:
    """SQL text of the street-type rule applied to the name ``arg``."""
    pairs = ", ".join(f"'{k}', '{v}'" for k, v in sorted(street_type_lookup().items()))
    folded = fold_sql(arg)
    one = f"try_element_at(map({pairs}), regexp_extract({folded}, '^([^ ]+)( |$)', 1))"
    two = f"try_element_at(map({pairs}), regexp_extract({folded}, '^([^ ]+ [^ ]+)( |$)', 1))"
    return f"CASE WHEN {arg} IS NULL THEN NULL ELSE coalesce({two}, {one}, '{OTHER_STREET_TYPE}') END"


def register_sql(spark: SparkSession, reg: Registry) -> None:
    """Create the views and functions of the SQL interface in this session.

    Views: commune, ancienne_commune, commune_code_postal, voie, adresse,
    adresse_parcelle and adresses_flat. Functions: fold_label(text),
    street_type(name), department_code(code_insee), addresses_of_commune(code) and
    streets_matching(keyword).
    """
    for name, df in reg.tables().items():
        df.createOrReplaceTempView(name)
    denormalize(reg).createOrReplaceTempView("adresses_flat")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION fold_label(s STRING) RETURNS STRING RETURN {fold_sql('s')}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION street_type(s STRING) RETURNS STRING RETURN {street_type_sql('s')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION department_code(c STRING) RETURNS STRING RETURN "
        "CASE WHEN startswith(c, '97') OR startswith(c, '98') THEN substring(c, 1, 3) ELSE substring(c, 1, 2) END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION addresses_of_commune(code STRING) "
        "RETURNS TABLE (id STRING, numero INT, rep STRING, nom_voie STRING, code_postal STRING) RETURN "
        "SELECT id, numero, rep, nom_voie, code_postal FROM adresses_flat WHERE code_insee = code"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION streets_matching(keyword STRING) "
        "RETURNS TABLE (id_voie STRING, code_insee STRING, nom_voie STRING) RETURN "
        "SELECT id_voie, code_insee, nom_voie FROM voie "
        "WHERE instr(fold_label(nom_voie), fold_label(keyword)) > 0"
    )
