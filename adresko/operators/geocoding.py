"""Geocoding in both directions: from a point to the nearest address, and from text to an address.

Neither compares everything with everything. Points meet only the addresses of neighbouring
grid cells, in small cells first and in larger ones where those are empty. Street names
meet only names that share a piece with them, which all names within the allowed number
of edits do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresko.functions.geo import EARTH_RADIUS_M, gps_valid, great_circle_m
from adresko.functions.text import fold_text, full_street_name
from adresko.session import written

#: Addresses this much farther than the nearest one count as equally near.
TIE_M = 0.01
#: Parts of the greatest distance within which a nearest address is looked for, one after the other.
SEARCH_STEPS = (64, 8, 1)
#: The columns of the flat registry that ``geocode`` reads.
SEARCHED = ("id", "id_voie", "code_insee", "lon", "lat", "numero", "rep", "nom_voie", "code_postal", "nom_commune")


def _columns_in_row(row: Column, height: float, reach: float) -> Column:
    """Cells of a latitude row, each as wide as ``reach`` (an angle) at its narrowest neighbour row."""
    edge = F.least(F.lit(90.0), F.greatest(F.abs((row - 1) * height - 90), F.abs((row + 2) * height - 90)))
    ratio = F.lit(math.sin(reach)) / F.greatest(F.cos(F.radians(edge)), F.lit(1e-12))
    return F.when(ratio >= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.floor(F.lit(2 * math.pi) / F.asin(ratio)))).cast("long")


def _cell(row: Column, lon: Column, height: float, reach: float, aside: int = 0) -> Column:
    """The number of a cell, made of its row and its column; the columns go round the globe."""
    columns = _columns_in_row(row, height, reach)
    return row * F.lit(2**32) + F.pmod(F.floor((lon + 180) / 360 * columns) + aside, columns)


def _within(points: DataFrame, addresses: DataFrame, distance_m: float) -> DataFrame:
    """lon, lat, distance_m and id of the nearest address, for points that have one within the distance.

    Addresses are dealt out by cell once, which serves their grouping by position and the
    join. What a cell offers a point is cut down to its nearest addresses where the cell
    is, so the pairs compared never move.
    """
    reach = (distance_m + 2 * TIE_M) / EARTH_RADIUS_M
    height = math.degrees(reach)
    row = F.floor((F.col("lat") + 90) / height)
    around = F.array_distinct(F.array(*(_cell(row + i, F.col("lon"), height, reach, j) for i in (-1, 0, 1) for j in (-1, 0, 1))))
    in_cells = addresses.select(_cell(row, F.col("lon"), height, reach).alias("cell"), "id", F.col("lon").alias("x"), F.col("lat").alias("y"))
    places = in_cells.repartition("cell").groupBy("cell", "x", "y").agg(F.min("id").alias("id"))
    near = points.select("lon", "lat", F.explode(around).alias("cell")).join(places, "cell")
    pairs = near.select("cell", "lon", "lat", "id", great_circle_m("lon", "lat", "x", "y").alias("d")).where(F.col("d") <= distance_m + TIE_M)
    for group in (["cell", "lon", "lat"], ["lon", "lat"]):
        pairs = pairs.withColumn("distance_m", F.min("d").over(Window.partitionBy(*group))).where(F.col("d") <= F.col("distance_m") + TIE_M)
    return pairs.where(F.col("distance_m") <= distance_m).groupBy("lon", "lat").agg(F.min("distance_m").alias("distance_m"), F.min("id").alias("id"))


def nearest_addresses(points: DataFrame, addresses: DataFrame, max_distance_m: float = 1000.0) -> DataFrame:
    """``points`` (with lon and lat) with distance_m and id of the nearest of ``addresses``.

    Both are null when no address lies within the distance, bound included. Of addresses
    at most a centimetre farther than the nearest one, the smallest id is taken. Rows with
    invalid coordinates are left out of ``addresses`` and find nothing as points. Equal
    positions are searched for once, and a position with many addresses counts as one.
    ``addresses`` are read once for each search step.
    """
    addresses = addresses.where(gps_valid("lon", "lat"))
    left = points.where(gps_valid("lon", "lat")).select("lon", "lat").distinct()
    found = []
    for part in SEARCH_STEPS:
        # An answer near the edge could have an equal just beyond it, so the next step decides.
        last = part == SEARCH_STEPS[-1]
        step = _within(left, addresses, max_distance_m / part)
        found.append(written(step if last else step.where(F.col("distance_m") <= max_distance_m / part - TIE_M), "nearest"))
        left = left.join(found[-1], ["lon", "lat"], "left_anti")
    answers = found[0]
    for more in found[1:]:
        answers = answers.unionByName(more)
    answers = answers.select(F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), "distance_m", "id")
    return points.join(answers, (F.col("lon") == F.col("_lon")) & (F.col("lat") == F.col("_lat")), "left").drop("_lon", "_lat")


def _pieces(name: Column, max_edits: int) -> Column:
    """A name cut into one piece more than there can be edits, each with its length class and place."""
    n, parts = F.length(name), max_edits + 1
    bounds = [F.floor(n * k / parts).cast("int") for k in range(parts + 1)]
    return F.array(*(F.struct(n.alias("n"), F.lit(k).alias("k"), name.substr(bounds[k] + 1, bounds[k + 1] - bounds[k]).alias("piece")) for k in range(parts)))


def _possible_pieces(name: Column, max_edits: int) -> Column:
    """The pieces that a name within the allowed edits can have, with all lengths and shifts."""
    parts, found = max_edits + 1, []
    for longer in range(-max_edits, max_edits + 1):
        n = F.length(name) + longer
        for k in range(parts):
            begin, end = (F.floor(n * i / parts).cast("int") for i in (k, k + 1))
            for shift in range(-max_edits, max_edits + 1):
                fits = (n >= 0) & (begin + shift >= 0) & (end + shift <= F.length(name))
                found.append(F.when(fits, F.struct(n.alias("n"), F.lit(k).alias("k"), name.substr(begin + shift + 1, end - begin).alias("piece"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def nearest_names(wanted: DataFrame, known: DataFrame, area: list[str], max_edits: int = 2) -> DataFrame:
    """For each (area, street) of ``wanted``, the streets of ``known`` in its area with fewest edits.

    Returns the area, street, found and edits, several rows if names are equally near. Of a
    name cut into ``max_edits`` + 1 pieces, edits leave one piece whole and shift it by as
    many places at most, so only names that share such a piece are compared (Li, Deng,
    Wang and Feng, "Pass-Join", 2011). Names that are known as they are need no comparison.
    """
    exact = wanted.join(known, [*area, "street"], "left_semi").select(*area, "street", F.col("street").alias("found"), F.lit(0).alias("edits"))
    others = wanted.join(known, [*area, "street"], "left_anti").withColumn("key", F.explode(_possible_pieces(F.col("street"), max_edits)))
    pieces = known.select(*area, F.col("street").alias("found"), F.explode(_pieces(F.col("street"), max_edits)).alias("key"))
    pairs = others.join(pieces, [*area, "key"]).select(*area, "street", "found").distinct()
    rated = pairs.withColumn("edits", F.levenshtein("street", "found")).where(F.col("edits") <= max_edits)
    least = rated.groupBy(*area, "street").agg(F.min("edits").alias("edits"))
    return exact.unionByName(rated.join(least, [*area, "street", "edits"]).select(*exact.columns))


def geocode(requests: DataFrame, flat: DataFrame, key: str, max_edits: int = 2) -> DataFrame:
    """The register's address, street or commune for each address given as text.

    ``requests`` has ``key``, numero, rep, nom_voie, code_postal and nom_commune. Names are
    compared folded, with the street type written in full. Among the addresses with the
    request's postal code and commune, the streets with fewest edits count, up to
    ``max_edits``. ``match`` is 'address' if one of them has the number and suffix, else
    'street', 'commune' or 'none', and the smallest id of that level gives the answer.
    """
    area, door = ["code_postal", "commune"], ["numero", "suffix"]

    def comparable(rows: DataFrame, *columns: str) -> DataFrame:
        folded = {"commune": fold_text("nom_commune"), "street": full_street_name(fold_text("nom_voie")), "suffix": fold_text("rep")}
        return rows.select(*columns, "code_postal", "numero", *(F.nullif(c, F.lit("")).alias(n) for n, c in folded.items()))

    asked = written(comparable(requests, key), "requests")
    homes = comparable(flat, "id", "code_insee", "id_voie", "lon", "lat").where("code_postal IS NOT NULL AND commune IS NOT NULL")
    doors = written(homes.groupBy(*area, "street", *door).agg(F.min(F.struct("id", "code_insee", "id_voie", "lon", "lat")).alias("home")), "doors")
    streets = written(doors.where("street IS NOT NULL").groupBy(*area, "street").agg(F.min("home").alias("home")), "streets")
    communes = doors.groupBy(*area).agg(F.min("home").alias("in_commune"))
    wanted = asked.where("street IS NOT NULL").select(*area, "street").distinct()
    names = written(nearest_names(wanted, streets.select(*area, "street"), area, max_edits), "nearest-names")
    found = names.join(streets.select(*area, F.col("street").alias("found"), "home"), [*area, "found"])
    in_street = found.groupBy(*area, "street").agg(F.min("edits").alias("edits"), F.min("home").alias("in_street"))
    # A missing suffix equals a missing one; '' stands for it, as no suffix is empty.
    some_suffix = F.coalesce("suffix", F.lit("")).alias("suffix")
    at_door = names.join(doors.select(*area, F.col("street").alias("found"), "numero", some_suffix, "home"), [*area, "found"])
    at_door = at_door.groupBy(*area, "street", *door).agg(F.min("home").alias("at_door"))
    rows = (
        asked.withColumn("suffix", some_suffix)
        .join(communes, area, "left")
        .join(in_street, [*area, "street"], "left")
        .join(at_door, [*area, "street", *door], "left")
    )
    answer = F.coalesce("at_door", "in_street", "in_commune")
    match = F.when(F.col("at_door").isNotNull(), "address").when(F.col("in_street").isNotNull(), "street").when(F.col("in_commune").isNotNull(), "commune")
    return rows.select(
        key,
        F.coalesce(match, F.lit("none")).alias("match"),
        "edits",
        F.col("at_door.id").alias("id"),
        F.coalesce("at_door", "in_street")["id_voie"].alias("id_voie"),
        answer["code_insee"].alias("code_insee"),
        F.col("at_door.lon").alias("lon"),
        F.col("at_door.lat").alias("lat"),
    )
