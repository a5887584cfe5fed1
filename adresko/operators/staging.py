"""Staging: typed, cleaned address rows that every later job reads.

Staging is one projection (no shuffle): it trims every text value, turns blanks into
NULL, casts the numeric, flag and parcel columns, and derives the department, the
street key and the street type. No row is dropped, so quality checks still see every
defect of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresko.functions.text import (
    clean_text,
    department_code,
    digits_to_int,
    flag_to_bool,
    fold_text,
    parcel_ids,
    plain_number_to_double,
    street_key,
    street_type_of_folded,
)
from adresko.schema import SOURCE_COLUMNS

_DOUBLE_COLUMNS = ("x", "y", "lon", "lat")


def _typed(name: str):
    c = F.col(name)
    if name == "numero":
        return digits_to_int(c)
    if name in _DOUBLE_COLUMNS:
        return plain_number_to_double(c)
    if name == "certification_commune":
        return flag_to_bool(c)
    if name == "cad_parcelles":
        return parcel_ids(c)
    return c


def stage_addresses(raw: DataFrame) -> DataFrame:
    """Typed and cleaned rows, one per input row, with three derived columns appended.

    Source columns (and ``source_file``) present in ``raw`` are cleaned in place; other
    columns, such as a change's sequence number, pass through unchanged. Appended:
    ``code_departement`` (from ``code_insee``), ``id_voie`` (commune code and the id's
    street code) and ``type_voie`` (street type of the name).
    """
    text_cols = [c for c in raw.columns if c in SOURCE_COLUMNS or c == "source_file"]
    cleaned = raw.select(
        *[clean_text(c).alias(c) if c in text_cols else F.col(c) for c in raw.columns]
    )
    typed = cleaned.select(
        *[_typed(c).alias(c) if c in SOURCE_COLUMNS else F.col(c) for c in cleaned.columns]
    )
    return typed.select(
        "*",
        department_code("code_insee").alias("code_departement"),
        street_key("id", "code_insee").alias("id_voie"),
        street_type_of_folded(fold_text("nom_voie")).alias("type_voie"),
    )


def classify_street_types(raw: DataFrame) -> DataFrame:
    """Each distinct trimmed, non-empty street name with its folded form and street type."""
    names = raw.select(clean_text("nom_voie").alias("nom_voie")).where(F.col("nom_voie").isNotNull())
    return names.distinct().select(
        "nom_voie",
        fold_text("nom_voie").alias("folded"),
        street_type_of_folded(fold_text("nom_voie")).alias("type_voie"),
    )
