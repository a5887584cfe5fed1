"""The normalised register: six tables built from staged rows, and the way back.

Every build step is a grouped aggregation whose partial (map-side) phase shrinks the
data before the shuffle, so a commune holding a third of all rows still costs one small
hash-map entry per task rather than one giant group. Choices between disagreeing rows
use ``min`` over a struct whose leading fields encode the preference order: a single
aggregate with partial merging, never a window over a whole group.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresko.functions.text import department_code, street_type
from adresko.plans.repeats import MOST_SHARED_KEYS, split_by_repeats
from adresko.schema import (
    ADDRESS_COLUMNS,
    COMMUNE_COLUMNS,
    FLAT_COLUMNS,
    FORMER_COMMUNE_COLUMNS,
    PARCEL_LINK_COLUMNS,
    POSTAL_LINK_COLUMNS,
    REGISTRY_KEYS,
    SOURCE_COLUMNS,
    STREET_COLUMNS,
)
from adresko.session import written

DEFAULT_BUILD_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TABLE_NAMES = list(REGISTRY_KEYS)
#: Hashes of ids with several rows that are sent to every task.
MOST_SHARED_IDS = MOST_SHARED_KEYS


def ts_literal(at: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    if isinstance(at, str):
        return F.to_timestamp(F.lit(at))
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.to_timestamp(F.lit(at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")))


def most_frequent(c: Column | str) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value in code point order."""
    return F.mode(c, deterministic=True)


@dataclass(frozen=True)
class Registry:
    """The six normalised tables.

    ``changed`` has rows of (table, code_departement of rows that differ) for the changes made
    since the register was read, so that only those departments need to be written. The rows of
    the tables in ``in_place`` already lie together by department.
    """

    commune: DataFrame
    ancienne_commune: DataFrame
    commune_code_postal: DataFrame
    voie: DataFrame
    adresse: DataFrame
    adresse_parcelle: DataFrame
    changed: tuple[tuple[str, DataFrame], ...] = ()
    in_place: frozenset[str] = frozenset()

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def replace(self, **tables: DataFrame) -> "Registry":
        return dataclasses.replace(self, **tables, in_place=self.in_place - set(tables))

    def merged(self, table: str, kept: DataFrame, moved: DataFrame) -> "Registry":
        """The same register with ``table`` made of stored rows, which stay where they are, and of others."""
        rows = kept.unionByName(moved.select(*kept.columns).hint("rebalance", "code_departement"))
        return dataclasses.replace(self.replace(**{table: rows}), in_place=self.in_place | {table})

    def touching(self, departments: DataFrame, *tables: str) -> "Registry":
        """The same register, with the departments in ``departments`` marked as changed in ``tables``."""
        rows = departments.select("code_departement")
        return dataclasses.replace(self, changed=(*self.changed, *((t, rows) for t in tables)))


def build_communes(staged: DataFrame) -> DataFrame:
    """One row per commune code with its most frequent name."""
    return (
        staged.where(F.col("code_insee").isNotNull())
        .groupBy("code_insee")
        .agg(most_frequent("nom_commune").alias("nom_commune"))
        .select(*COMMUNE_COLUMNS[:2], department_code("code_insee").alias("code_departement"))
    )


def build_former_communes(staged: DataFrame) -> DataFrame:
    """Merged communes and the commune that absorbed them, with their most frequent name."""
    return (
        staged.where(F.col("code_insee").isNotNull() & F.col("code_insee_ancienne_commune").isNotNull())
        .groupBy("code_insee", "code_insee_ancienne_commune")
        .agg(most_frequent("nom_ancienne_commune").alias("nom_ancienne_commune"))
        .select(*FORMER_COMMUNE_COLUMNS[:3], department_code("code_insee").alias("code_departement"))
    )


def build_postal_links(staged: DataFrame) -> DataFrame:
    """Observed commune/postal-code pairs with their routing label and row count."""
    return (
        staged.where(F.col("code_insee").isNotNull() & F.col("code_postal").isNotNull())
        .groupBy("code_insee", "code_postal")
        .agg(
            most_frequent("libelle_acheminement").alias("libelle_acheminement"),
            F.count(F.lit(1)).alias("address_rows_count"),
        )
        .select(*POSTAL_LINK_COLUMNS[:4], department_code("code_insee").alias("code_departement"))
    )


def build_streets(staged: DataFrame) -> DataFrame:
    """One row per street key, with its winning name, label, land-tax code and type.

    The name is the most frequent one; the standard label is the most frequent among rows
    carrying that name, so it is taken per (street, name) before the name is chosen.
    """
    rows = staged.where(F.col("id_voie").isNotNull())
    per_name = (
        rows.where(F.col("nom_voie").isNotNull())
        .groupBy("id_voie", "nom_voie")
        .agg(F.count(F.lit(1)).alias("n"), most_frequent("nom_afnor").alias("nom_afnor"))
    )
    chosen = per_name.groupBy("id_voie").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "nom_voie", "nom_afnor")).alias("w")
    )
    others = rows.groupBy("id_voie").agg(
        most_frequent("id_fantoir").alias("id_fantoir"),
        most_frequent("source_nom_voie").alias("source_nom_voie"),
    )
    return others.join(chosen, "id_voie", "left").select(
        "id_voie",
        F.substring_index("id_voie", "_", 1).alias("code_insee"),
        "id_fantoir",
        F.col("w.nom_voie").alias("nom_voie"),
        F.col("w.nom_afnor").alias("nom_afnor"),
        street_type(F.col("w.nom_voie")).alias("type_voie"),
        "source_nom_voie",
        department_code(F.substring_index("id_voie", "_", 1)).alias("code_departement"),
    )


def _winner_order_key() -> list[Column]:
    """Preference order of rows sharing an id: certified, then geolocated, then smallest."""
    cert = F.col("certification_commune")
    return [
        F.when(cert, 0).when(~cert, 1).otherwise(2).alias("_cert_rank"),
        F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), 0).otherwise(1).alias("_geo_rank"),
    ]


def winning_rows(staged: DataFrame) -> DataFrame:
    """One staged row per non-NULL id (rows without id or commune are left out).

    The winner is chosen with one ``min`` over a struct: certified rows first, then rows
    with both coordinates, then the smallest row comparing the 23 source columns in file
    order with NULLs first. Partial aggregation keeps one candidate per id per task.

    Most ids have one row. So hashes of the ids are counted first, and only rows whose hash
    comes twice are sorted and moved to be compared; the others stay where they are. Beyond
    ``MOST_SHARED_IDS`` such hashes, too many to send to every task, all rows are compared.
    The chosen rows are stored, so the result can be read several times.
    """
    # Only what the address and parcel tables need rides along: fields inside the
    # aggregated struct cannot be pruned later, and the street type is costly to derive.
    rest = [c for c in staged.columns if c not in SOURCE_COLUMNS and c not in ("type_voie", "source_file")]
    rows = staged.where(F.col("id").isNotNull() & F.col("code_insee").isNotNull()).select(*SOURCE_COLUMNS, *rest)
    key = F.struct(*_winner_order_key(), *[F.col(c) for c in rows.columns])

    def chosen(some: DataFrame) -> DataFrame:
        least = some.groupBy("id").agg(F.min(key).alias("w"))
        return written(least.select(*[F.col(f"w.{c}").alias(c) for c in rows.columns]), "winning-rows")

    alone, several = split_by_repeats(rows, F.xxhash64("id"), MOST_SHARED_IDS)
    return alone.unionByName(chosen(several))


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Staged rows that cannot become addresses, with the reason."""
    reason = F.when(F.col("id").isNull(), F.lit("missing_id")).when(
        F.col("code_insee").isNull(), F.lit("missing_code_insee")
    )
    return staged.where(reason.isNotNull()).withColumn("reason", reason)


def addresses_from_winners(winners: DataFrame, at: dt.datetime | str = DEFAULT_BUILD_TIME) -> DataFrame:
    stamp = ts_literal(at)
    return winners.select(
        *[c for c in ADDRESS_COLUMNS if c not in ("created_at", "updated_at")],
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def parcel_links_from_winners(winners: DataFrame) -> DataFrame:
    return winners.select(
        "id", F.explode("cad_parcelles").alias("id_parcelle"), "code_departement"
    ).select(*PARCEL_LINK_COLUMNS)


def build_addresses(
    staged: DataFrame, at: dt.datetime | str = DEFAULT_BUILD_TIME
) -> tuple[DataFrame, DataFrame]:
    """(addresses, rejects): one row per id from its winning row, stamped ``at``."""
    return addresses_from_winners(winning_rows(staged), at), rejected_rows(staged)


def build_parcel_links(staged: DataFrame) -> DataFrame:
    """One row per address and parcel of the address's winning row."""
    return parcel_links_from_winners(winning_rows(staged))


def normalize(staged: DataFrame, at: dt.datetime | str = DEFAULT_BUILD_TIME) -> tuple[Registry, DataFrame]:
    """The whole transform from staged rows to the six tables, plus rejected rows."""
    winners = winning_rows(staged)
    reg = Registry(
        commune=build_communes(staged),
        ancienne_commune=build_former_communes(staged),
        commune_code_postal=build_postal_links(staged),
        voie=build_streets(staged),
        adresse=addresses_from_winners(winners, at),
        adresse_parcelle=parcel_links_from_winners(winners),
    )
    return reg, rejected_rows(staged)


def parcels_per_address(links: DataFrame) -> DataFrame:
    """Sorted parcel ids per address id."""
    return links.groupBy("id").agg(F.array_sort(F.collect_list("id_parcelle")).alias("cad_parcelles"))


def denormalize(reg: Registry, columns: list[str] | None = None) -> DataFrame:
    """Flat addresses rebuilt from the six tables, one row per address.

    With ``columns``, only the tables that hold one of them are joined. The commune-level
    tables are small and become broadcasts when adaptive execution measures them under the
    broadcast threshold; streets and parcels join on their keys.
    """
    wanted = columns or FLAT_COLUMNS
    flat = reg.adresse
    parents = [
        (reg.voie, ["id_voie"], ["id_fantoir", "nom_voie", "nom_afnor", "type_voie", "source_nom_voie"]),
        (reg.commune, ["code_insee"], ["nom_commune"]),
        (reg.commune_code_postal, ["code_insee", "code_postal"], ["libelle_acheminement"]),
        (reg.ancienne_commune, ["code_insee", "code_insee_ancienne_commune"], ["nom_ancienne_commune"]),
    ]
    for table, keys, held in parents:
        if needed := [c for c in held if c in wanted]:
            flat = flat.join(table.select(*keys, *needed), keys, "left")
    if "cad_parcelles" in wanted:
        flat = flat.join(parcels_per_address(reg.adresse_parcelle), "id", "left")
        flat = flat.withColumn("cad_parcelles", F.coalesce("cad_parcelles", F.array().cast("array<string>")))
    return flat.select(*wanted)


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def integrity_violations(reg: Registry) -> DataFrame:
    """Constraint violations as (table_name, rule, key_value); empty for a sound registry."""
    out: list[DataFrame] = []

    def emit(df: DataFrame, table: str, rule: str) -> None:
        keys = REGISTRY_KEYS[table]
        out.append(df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), _key_text(keys).alias("key_value")))

    for table, keys in REGISTRY_KEYS.items():
        t = reg.tables()[table]
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        emit(t.where(any_null), table, "null_key")
        repeated = t.groupBy(*keys).count().where(F.col("count") > 1)
        emit(repeated, table, "repeated_key")

    communes = reg.commune.select("code_insee").where(F.col("code_insee").isNotNull())
    for table in ("ancienne_commune", "commune_code_postal", "voie", "adresse"):
        t = reg.tables()[table].where(F.col("code_insee").isNotNull())
        emit(t.join(communes, "code_insee", "left_anti"), table, "orphan_commune")

    a = reg.adresse
    streets = reg.voie.select("id_voie", F.col("code_insee").alias("street_insee"))
    emit(a.where(F.col("id_voie").isNotNull()).join(streets, "id_voie", "left_anti"), "adresse", "orphan_street")
    pairs = reg.commune_code_postal.select("code_insee", "code_postal")
    emit(
        a.where(F.col("code_postal").isNotNull()).join(pairs, ["code_insee", "code_postal"], "left_anti"),
        "adresse",
        "orphan_postal_pair",
    )
    former = reg.ancienne_commune.select("code_insee", "code_insee_ancienne_commune")
    emit(
        a.where(F.col("code_insee_ancienne_commune").isNotNull()).join(
            former, ["code_insee", "code_insee_ancienne_commune"], "left_anti"
        ),
        "adresse",
        "orphan_former_commune",
    )
    emit(
        reg.adresse_parcelle.join(a.select("id"), "id", "left_anti"),
        "adresse_parcelle",
        "orphan_address",
    )
    emit(
        a.join(streets, "id_voie", "inner").where(~F.col("code_insee").eqNullSafe(F.col("street_insee"))),
        "adresse",
        "street_commune_differs",
    )
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()


def roundtrip_diff(staged: DataFrame, flat: DataFrame) -> DataFrame:
    """Rows that normalising lost or altered ('lost') and registry rows not staged ('added').

    Equal rows of both sides meet in one grouping, which moves every row once. What one side
    has more of is repeated as often as it is missing on the other.
    """
    from adresko.schema import FLAT_SHARED_COLUMNS

    sides = [df.select(*FLAT_SHARED_COLUMNS, F.lit(n).alias("_n")) for df, n in ((staged, 1), (flat, -1))]
    surplus = sides[0].unionByName(sides[1]).groupBy(*FLAT_SHARED_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    side = F.when(F.col("_n") > 0, F.lit("lost")).otherwise(F.lit("added"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n")))
    return surplus.select(side.alias("side"), *FLAT_SHARED_COLUMNS, times.alias("_time")).drop("_time")


__all__ = [
    "ADDRESS_COLUMNS",
    "STREET_COLUMNS",
    "Registry",
    "build_addresses",
    "build_communes",
    "build_former_communes",
    "build_parcel_links",
    "build_postal_links",
    "build_streets",
    "denormalize",
    "integrity_violations",
    "normalize",
    "roundtrip_diff",
    "winning_rows",
]
