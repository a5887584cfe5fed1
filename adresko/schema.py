"""Column lists and types shared by every job.

The source record is the 23-column department export; the raw landing table adds
``source_file``. Staging types those columns and adds the department, the street key
and the street type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 columns of a department export, in file order.
SOURCE_COLUMNS = [
    "id",
    "id_fantoir",
    "numero",
    "rep",
    "nom_voie",
    "code_postal",
    "code_insee",
    "nom_commune",
    "code_insee_ancienne_commune",
    "nom_ancienne_commune",
    "x",
    "y",
    "lon",
    "lat",
    "type_position",
    "alias",
    "nom_ld",
    "libelle_acheminement",
    "nom_afnor",
    "source_position",
    "source_nom_voie",
    "certification_commune",
    "cad_parcelles",
]

RAW_COLUMNS = SOURCE_COLUMNS + ["source_file"]

# Typed columns after staging; the others stay strings.
STAGED_TYPES: dict[str, T.DataType] = {
    "numero": T.IntegerType(),
    "x": T.DoubleType(),
    "y": T.DoubleType(),
    "lon": T.DoubleType(),
    "lat": T.DoubleType(),
    "certification_commune": T.BooleanType(),
    "cad_parcelles": T.ArrayType(T.StringType()),
}

DERIVED_COLUMNS = ["code_departement", "id_voie", "type_voie"]
STAGED_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS
# Columns that the staged rows and the flat registry share.
FLAT_SHARED_COLUMNS = SOURCE_COLUMNS + DERIVED_COLUMNS

# The four fields without which an address is incomplete.
ESSENTIAL_FIELDS = ["numero", "nom_voie", "code_postal", "nom_commune"]

COMMUNE_COLUMNS = ["code_insee", "nom_commune", "code_departement"]
FORMER_COMMUNE_COLUMNS = [
    "code_insee",
    "code_insee_ancienne_commune",
    "nom_ancienne_commune",
    "code_departement",
]
POSTAL_LINK_COLUMNS = [
    "code_insee",
    "code_postal",
    "libelle_acheminement",
    "address_rows_count",
    "code_departement",
]
STREET_COLUMNS = [
    "id_voie",
    "code_insee",
    "id_fantoir",
    "nom_voie",
    "nom_afnor",
    "type_voie",
    "source_nom_voie",
    "code_departement",
]
ADDRESS_COLUMNS = [
    "id",
    "id_voie",
    "code_insee",
    "code_postal",
    "code_insee_ancienne_commune",
    "numero",
    "rep",
    "x",
    "y",
    "lon",
    "lat",
    "type_position",
    "source_position",
    "alias",
    "nom_ld",
    "certification_commune",
    "code_departement",
    "created_at",
    "updated_at",
]
PARCEL_LINK_COLUMNS = ["id", "id_parcelle", "code_departement"]

# Registry tables with their key columns, in build order.
REGISTRY_KEYS: dict[str, list[str]] = {
    "commune": ["code_insee"],
    "ancienne_commune": ["code_insee", "code_insee_ancienne_commune"],
    "commune_code_postal": ["code_insee", "code_postal"],
    "voie": ["id_voie"],
    "adresse": ["id"],
    "adresse_parcelle": ["id", "id_parcelle"],
}

REGISTRY_COLUMNS: dict[str, list[str]] = {
    "commune": COMMUNE_COLUMNS,
    "ancienne_commune": FORMER_COMMUNE_COLUMNS,
    "commune_code_postal": POSTAL_LINK_COLUMNS,
    "voie": STREET_COLUMNS,
    "adresse": ADDRESS_COLUMNS,
    "adresse_parcelle": PARCEL_LINK_COLUMNS,
}

# Columns of an address that a change can alter; equal values mean "unchanged".
ADDRESS_COMPARED_COLUMNS = [
    "numero",
    "rep",
    "code_postal",
    "code_insee",
    "code_insee_ancienne_commune",
    "x",
    "y",
    "lon",
    "lat",
    "type_position",
    "source_position",
    "alias",
    "nom_ld",
    "certification_commune",
    "cad_parcelles",
]

FLAT_COLUMNS = SOURCE_COLUMNS + ["code_departement", "id_voie", "type_voie", "created_at", "updated_at"]
