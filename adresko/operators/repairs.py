"""Corrections of address defects that the data itself can settle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresko.functions.geo import from_lambert93
from adresko.functions.text import parse_address_id
from adresko.operators.changes import DEFAULT_CHANGE_TIME
from adresko.operators.model import Registry, denormalize, ts_literal
from adresko.schema import ADDRESS_COLUMNS, POSTAL_LINK_COLUMNS
from adresko.session import written

REPAIRED = ["numero", "code_postal", "lon", "lat"]


def _inside(lon: Column | str, lat: Column | str) -> Column:
    """True for a point within the box of the row's department, edges included."""
    lon, lat = (F.col(c) if isinstance(c, str) else c for c in (lon, lat))
    return F.coalesce(lon.between(F.col("min_lon"), F.col("max_lon")) & lat.between(F.col("min_lat"), F.col("max_lat")), F.lit(False))


def find_repairs(flat: DataFrame, postal_ref: DataFrame, boxes: DataFrame) -> DataFrame:
    """Addresses with a defect that can be settled: id, corrections and the values afterwards.

    Each correction is judged on the address as it is:

    * 'numero': a missing number is taken from the id;
    * 'code_postal': a missing or unofficial code becomes the same code with its leading
      zero, if that is official for the commune, or else the commune's only code;
    * 'position': a missing point, or one outside its department, becomes the point with
      longitude and latitude exchanged, or else the one that x and y stand for, if it lies
      inside. Overseas x and y use other grids and are not read.
    """
    pairs = postal_ref.select("code_insee", "code_postal").distinct()
    only = pairs.groupBy("code_insee").agg(F.count(F.lit(1)).alias("codes"), F.min("code_postal").alias("code")).where("codes = 1").select("code_insee", F.col("code").alias("_only"))
    as_is = pairs.withColumn("_official", F.lit(True))
    padded = pairs.where("code_postal LIKE '0%'").select("code_insee", F.substring("code_postal", 2, 1000).alias("code_postal"), F.col("code_postal").alias("_padded"))
    # One row for each department of the country.
    box = F.broadcast(boxes.select("code_departement", "min_lon", "max_lon", "min_lat", "max_lat"))
    keys = ["code_insee", "code_postal"]
    rows = flat.join(as_is, keys, "left").join(padded, keys, "left").join(only, "code_insee", "left").join(box, "code_departement", "left")
    from_id = parse_address_id("id")
    number = F.when(F.col("numero").isNull() & from_id["parsed"], from_id["number"])
    code = F.when(F.col("_official").isNull(), F.coalesce("_padded", "_only"))
    point = from_lambert93("x", "y")
    misplaced = F.col("min_lon").isNotNull() & ~_inside("lon", "lat")
    mainland = ~F.startswith("code_departement", F.lit("97"))
    place = F.when(misplaced & _inside("lat", "lon"), F.struct(F.col("lat").alias("lon"), F.col("lon").alias("lat"))).when(
        misplaced & mainland & _inside(point["lon"], point["lat"]), point
    )
    found = rows.select("id", "code_insee", "code_departement", *REPAIRED, number.alias("_numero"), code.alias("_code"), place.alias("_place"))
    made = {"numero": "_numero", "code_postal": "_code", "position": "_place"}
    corrections = F.array_compact(F.array(*(F.when(F.col(c).isNotNull(), F.lit(name)) for name, c in made.items())))
    return found.withColumn("corrections", corrections).where(F.size("corrections") > 0).select(
        "id", "code_insee", "code_departement", "corrections",
        F.coalesce("_numero", "numero").alias("numero"),
        F.coalesce("_code", "code_postal").alias("code_postal"),
        F.coalesce("_place.lon", "lon").alias("lon"),
        F.coalesce("_place.lat", "lat").alias("lat"),
    )


def repair_addresses(
    reg: Registry, postal_ref: DataFrame, boxes: DataFrame, at: dt.datetime | str = DEFAULT_CHANGE_TIME
) -> tuple[Registry, DataFrame]:
    """(registry, report) with all repairs made, their postal pairs added and updated_at moved."""
    repairs = written(find_repairs(denormalize(reg), postal_ref, boxes), "repairs")
    new = repairs.select("id", F.struct(*REPAIRED).alias("_new"))
    values = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in REPAIRED}
    values["updated_at"] = F.when(F.col("_new").isNotNull(), ts_literal(at)).otherwise(F.col("updated_at"))
    adresse = reg.adresse.join(new, "id", "left").select(*(values.get(c, F.col(c)).alias(c) for c in ADDRESS_COLUMNS))
    keys = ["code_insee", "code_postal"]
    labels = postal_ref.groupBy(*keys).agg(F.min("libelle_acheminement").alias("libelle_acheminement"))
    needed = repairs.where(F.array_contains("corrections", "code_postal")).groupBy(*keys, "code_departement").agg(F.count(F.lit(1)).alias("address_rows_count"))
    pairs = needed.join(reg.commune_code_postal.select(*keys), keys, "left_anti").join(labels, keys).select(*POSTAL_LINK_COLUMNS)
    links = reg.commune_code_postal.select(*POSTAL_LINK_COLUMNS).unionByName(pairs)
    repaired = reg.replace(adresse=adresse, commune_code_postal=links).touching(repairs, "adresse").touching(pairs, "commune_code_postal")
    return repaired, repairs.select("id", "corrections", *REPAIRED)
