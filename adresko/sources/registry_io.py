"""Storing and reopening the normalised register as versions of partitioned Parquet tables.

A register lives in one root folder. Each version has a manifest that lists, per table, the
folders holding its rows::

    <root>/<table>/version=<name>/code_departement=<code>/   rows
    <root>/versions/<name>/parts                             manifest, written last
    <root>/versions/<name>/<extra>                           report, rejects and the like

A change writes only the departments that it touches. For all others the new manifest
names the files of earlier versions, so an edit costs as much as its departments, and every
earlier version stays readable. Readers only see versions with a manifest: a job that dies
midway leaves nothing half-visible and can simply run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adresko.operators.model import Registry
from adresko.schema import REGISTRY_COLUMNS
from adresko.session import freed_shuffles

S, I, D, B, TS, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType(), T.LongType()

_TYPES: dict[str, T.DataType] = {
    "numero": I,
    "x": D,
    "y": D,
    "lon": D,
    "lat": D,
    "certification_commune": B,
    "created_at": TS,
    "updated_at": TS,
    "address_rows_count": L,
}

PARTITION_COLUMN = "code_departement"


def table_schema(name: str) -> T.StructType:
    """Explicit schema of a registry table, so codes keep their leading zeros on read."""
    return T.StructType([T.StructField(c, _TYPES.get(c, S), True) for c in REGISTRY_COLUMNS[name]])


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None, in_place: bool = False) -> None:
    """Write one table partitioned by department, files sorted by ``sort_by``.

    A rebalance on the department lets adaptive execution size the write tasks from
    measured shuffle data: small departments are coalesced into one file, and a
    department holding a third of the country is split over many tasks. Within each
    file rows are sorted, which keeps row-group statistics narrow. Rows that lie together
    by department already are written ``in_place``, without being moved.
    """
    keys = sort_by or []
    out = (df if in_place else df.hint("rebalance", PARTITION_COLUMN)).sortWithinPartitions(PARTITION_COLUMN, *keys)
    with freed_shuffles(df.sparkSession):
        out.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)


_SORT = {
    "commune": ["code_insee"],
    "ancienne_commune": ["code_insee", "code_insee_ancienne_commune"],
    "commune_code_postal": ["code_insee", "code_postal"],
    "voie": ["id_voie"],
    "adresse": ["code_insee", "id_voie", "numero", "id"],
    "adresse_parcelle": ["id", "id_parcelle"],
}

_PARTS_SCHEMA = "table_name string, part string"


def _folder(department: str | None) -> str:
    """The name that Spark gives to a department's folder."""
    return f"{PARTITION_COLUMN}={department or '__HIVE_DEFAULT_PARTITION__'}"


def _publish(spark: SparkSession, root: str, name: str, parts: dict[str, list[str]], extra: dict[str, DataFrame]) -> str:
    path = f"{root}/versions/{name}"
    for what, df in extra.items():
        df.write.mode("errorifexists").parquet(f"{path}/{what}")
    rows = [(table, part) for table, folders in parts.items() for part in folders]
    spark.createDataFrame(rows, _PARTS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/parts")
    return path


def write_registry(reg: Registry, root: str, extra: dict[str, DataFrame] | None = None) -> str:
    """Write all six tables as the first version under ``root``; returns the version's path."""
    name = uuid.uuid4().hex
    for table, df in reg.tables().items():
        write_table(df.select(*REGISTRY_COLUMNS[table]), f"{root}/{table}/version={name}", _SORT[table])
    return _publish(reg.commune.sparkSession, root, name, {t: [f"version={name}"] for t in REGISTRY_COLUMNS}, extra or {})


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because nothing is stored at its path, not for any other fault."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_parts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The manifest of the version at ``path``: the folders of each table's rows."""
    parts: dict[str, list[str]] = {table: [] for table in REGISTRY_COLUMNS}
    try:
        rows = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts").collect()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        rows = []
    if not rows:
        raise FileNotFoundError(f"no published registry at {path}")
    for table, part in rows:
        parts[table].append(part)
    return parts


def _read_parts(spark: SparkSession, folder: str, parts: list[str], schema: T.StructType) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/{p}" for p in parts))
    return rows.select(*schema.fieldNames())


def read_registry(spark: SparkSession, path: str) -> Registry:
    """Reopen a published version with explicit schemas."""
    root = path.rsplit("/versions/", 1)[0]
    parts = read_parts(spark, path)
    return Registry(**{t: _read_parts(spark, f"{root}/{t}", parts[t], table_schema(t)) for t in REGISTRY_COLUMNS})
