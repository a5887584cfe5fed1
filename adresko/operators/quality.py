"""Data-quality checks over staged rows.

Each check is a filter or a join against a small lookup, so it streams through the
address rows in one pass. Lookups (official postal pairs, department boxes) are fixed
reference tables; adaptive execution broadcasts them once it has measured them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresko.functions.geo import gps_reason, gps_valid, great_circle_m, is_finite, to_lambert93
from adresko.functions.text import fold_text, parse_address_id
from adresko.operators.analytics import DUPLICATE_KEY
from adresko.plans.ordering import rank_within_groups
from adresko.plans.repeats import split_by_repeats
from adresko.schema import ESSENTIAL_FIELDS, SOURCE_COLUMNS
from adresko.session import written


def invalid_coordinates(staged: DataFrame) -> DataFrame:
    """Rows whose GPS point is missing or impossible, with the reason."""
    return (
        staged.withColumn("reason", gps_reason("lon", "lat"))
        .where(F.col("reason").isNotNull())
        .select("id", "code_insee", "code_departement", "lon", "lat", "reason")
    )


def id_mismatch_reason() -> Column:
    p = parse_address_id("id")
    return (
        F.when(~p["parsed"], F.lit("unparsed"))
        .when(F.col("code_insee").isNotNull() & (p["commune"] != F.col("code_insee")), F.lit("commune"))
        .when(F.col("numero").isNotNull() & (p["number"] != F.col("numero")), F.lit("numero"))
    )


def id_mismatches(staged: DataFrame) -> DataFrame:
    """Rows whose id does not parse or disagrees with the commune code or house number."""
    return (
        staged.where(F.col("id").isNotNull())
        .withColumn("reason", id_mismatch_reason())
        .where(F.col("reason").isNotNull())
        .select("id", "code_insee", "numero", "reason")
    )


def parse_address_ids(raw: DataFrame) -> DataFrame:
    """Each distinct raw id split into commune, street code, number and suffix."""
    ids = raw.select("id").where(F.col("id").isNotNull()).distinct()
    p = parse_address_id("id")
    return ids.select(
        "id",
        p["parsed"].alias("parsed"),
        p["commune"].alias("commune"),
        p["street_code"].alias("street_code"),
        p["number"].alias("number"),
        p["suffix"].alias("suffix"),
    )


def projection_mismatches(staged: DataFrame, tolerance_m: float = 1.0) -> DataFrame:
    """Mainland and Corsican rows whose x, y lie over ``tolerance_m`` from their projected GPS."""
    rows = staged.where(
        gps_reason("lon", "lat").isNull()
        & F.col("x").isNotNull()
        & F.col("y").isNotNull()
        & ~F.coalesce(F.col("code_departement").startswith("97"), F.lit(False))
    )
    proj = rows.withColumn("_p", to_lambert93("lon", "lat")).select(
        "id", "x", "y", F.col("_p.px").alias("px"), F.col("_p.py").alias("py")
    )
    finite = is_finite("px") & is_finite("py")
    dist = F.when(finite, F.sqrt((F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2))
    with_d = proj.withColumn("distance_m", dist)
    return with_d.where(
        F.col("distance_m").isNull() | (F.col("distance_m") > F.lit(float(tolerance_m)))
    ).select("id", "x", "y", "px", "py", "distance_m")


def label_mismatches(staged: DataFrame) -> DataFrame:
    """Rows whose folded street name and folded standard label differ (advisory)."""
    return (
        staged.where(F.col("nom_voie").isNotNull() & F.col("nom_afnor").isNotNull())
        .select("id", "nom_voie", "nom_afnor", fold_text("nom_voie").alias("folded_voie"), fold_text("nom_afnor").alias("folded_afnor"))
        .where(F.col("folded_voie") != F.col("folded_afnor"))
    )


def postal_mismatches(staged: DataFrame, postal_ref: DataFrame) -> DataFrame:
    """Rows whose (commune, postal code) pair is not an official pair."""
    ref = postal_ref.select("code_insee", "code_postal").distinct()
    return (
        staged.where(F.col("code_postal").isNotNull())
        .join(ref, ["code_insee", "code_postal"], "left_anti")
        .select("id", "code_insee", "nom_commune", "code_postal")
    )


def outside_box() -> Column:
    return (
        (F.col("lon") < F.col("min_lon"))
        | (F.col("lon") > F.col("max_lon"))
        | (F.col("lat") < F.col("min_lat"))
        | (F.col("lat") > F.col("max_lat"))
    )


def outside_department(staged: DataFrame, boxes: DataFrame) -> DataFrame:
    """Valid points outside the box of the department of their commune code (edges inside).

    The box table has one row per department, a bound fixed by the country's
    administrative map, so it is broadcast.
    """
    b = F.broadcast(boxes.select("code_departement", "min_lon", "max_lon", "min_lat", "max_lat"))
    return (
        staged.where(gps_reason("lon", "lat").isNull())
        .join(b, "code_departement", "inner")
        .where(outside_box())
        .select("id", "code_insee", "code_departement", "lon", "lat")
    )


def _middle(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median of value): the mean of the two middle values if their number is even.

    Values are ranked by a range-partitioned sort, so no group is gathered in one task.
    """
    ranked = rank_within_groups(rows.select(group, value, "located_addresses"), [group], [F.col(value).asc()], "_rank")
    n = F.col("located_addresses")
    middle = F.col("_rank").between(F.floor((n + 1) / 2), F.ceil((n + 1) / 2))
    return ranked.where(middle).groupBy(group).agg(F.avg(value).alias(f"_mid_{value}"))


def misplaced_addresses(addresses: DataFrame, max_distance_m: float = 2000.0) -> DataFrame:
    """Addresses lying farther than ``max_distance_m`` from the centre of their street.

    The centre is the median longitude and latitude of the street's located addresses, so a
    few wrong points do not move it. Streets with fewer than three are not judged.
    """
    located = addresses.where(F.col("id_voie").isNotNull() & gps_valid("lon", "lat")).select("id", "id_voie", "code_insee", "lon", "lat")
    sizes = located.groupBy("id_voie").agg(F.count(F.lit(1)).alias("located_addresses")).where("located_addresses >= 3")
    rows = written(located.join(sizes, "id_voie"), "located-addresses")
    placed = rows.join(_middle(rows, "id_voie", "lon"), "id_voie").join(_middle(rows, "id_voie", "lat"), "id_voie")
    far = placed.withColumn("distance_m", great_circle_m("lon", "lat", "_mid_lon", "_mid_lat")).where(F.col("distance_m") > max_distance_m)
    return far.select("id", "id_voie", "code_insee", "located_addresses", "distance_m")


def suspect_postal_codes(staged: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Rows whose postal code is rare within their commune (no lookup needed).

    Pair counts are aggregated first; the window over a commune then runs over its few
    postal codes, not over its addresses.
    """
    rows = staged.where(F.col("code_insee").isNotNull() & F.col("code_postal").isNotNull())
    pairs = rows.groupBy("code_insee", "code_postal").agg(F.count(F.lit(1)).alias("pair_rows"))
    w = Window.partitionBy("code_insee")
    scored = pairs.select(
        "code_insee",
        "code_postal",
        "pair_rows",
        F.sum("pair_rows").over(w).alias("commune_rows"),
        F.max("pair_rows").over(w).alias("top_rows"),
    ).withColumn("share", F.col("pair_rows") / F.col("commune_rows"))
    suspect = scored.where((F.col("share") < F.lit(float(min_share))) & (F.col("pair_rows") < F.col("top_rows")))
    return rows.select("id", "code_insee", "code_postal").join(
        suspect.select("code_insee", "code_postal", "pair_rows", "commune_rows", "share"),
        ["code_insee", "code_postal"],
        "inner",
    ).select("id", "code_insee", "code_postal", "pair_rows", "commune_rows", "share")


def incomplete_condition() -> Column:
    c = F.lit(False)
    for f in ESSENTIAL_FIELDS:
        c = c | F.col(f).isNull()
    return c


def address_anomalies(staged: DataFrame, postal_ref: DataFrame, boxes: DataFrame) -> DataFrame:
    """Every (id, reason) found by the checks, with the row's commune and department.

    One pass: the lookups are attached to each row as flags (official pair known,
    department box, member of a duplicate group), every reason is derived in one
    projection, and a single aggregation removes repeats and keeps the smallest codes.
    Only rows that may share their key are grouped to find duplicates.
    """
    ref = postal_ref.select("code_insee", "code_postal").distinct().withColumn("_pair_known", F.lit(True))
    b = F.broadcast(
        boxes.select(F.col("code_departement").alias("_box_dep"), "min_lon", "max_lon", "min_lat", "max_lat")
    )
    alone, several = split_by_repeats(staged, F.xxhash64(*DUPLICATE_KEY))
    groups = (
        several.groupBy(*DUPLICATE_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_k_{c}") for c in DUPLICATE_KEY], F.lit(True).alias("_dup"))
    )
    same_key = None
    for c in DUPLICATE_KEY:
        e = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        same_key = e if same_key is None else same_key & e
    flagged = several.join(groups, same_key, "left").select(*staged.columns, "_dup")
    rows = (
        alone.withColumn("_dup", F.lit(None).cast("boolean"))
        .unionByName(flagged)
        .where(F.col("id").isNotNull())
        .join(b, F.col("code_departement") == F.col("_box_dep"), "left")
        .join(ref, ["code_insee", "code_postal"], "left")
    )
    gps = gps_reason("lon", "lat")
    p = to_lambert93("lon", "lat")
    projected = (
        gps.isNull()
        & F.col("x").isNotNull()
        & F.col("y").isNotNull()
        & ~F.coalesce(F.col("code_departement").startswith("97"), F.lit(False))
    )
    far = ~(is_finite(p["px"]) & is_finite(p["py"])) | (
        F.sqrt((F.col("x") - p["px"]) ** 2 + (F.col("y") - p["py"]) ** 2) > F.lit(1.0)
    )
    label = (
        F.col("nom_voie").isNotNull()
        & F.col("nom_afnor").isNotNull()
        & (fold_text("nom_voie") != fold_text("nom_afnor"))
    )
    reasons = F.array_compact(
        F.array(
            gps,
            F.when(gps.isNull() & F.col("_box_dep").isNotNull() & outside_box(), F.lit("outside_department")),
            F.concat(F.lit("id_"), id_mismatch_reason()),
            F.when(projected & far, F.lit("projection")),
            F.when(label, F.lit("label")),
            F.when(F.col("code_postal").isNotNull() & F.col("_pair_known").isNull(), F.lit("postal_mismatch")),
            F.when(F.col("_dup"), F.lit("duplicate")),
            F.when(incomplete_condition(), F.lit("incomplete")),
        )
    )
    tagged = rows.select("id", "code_insee", "code_departement", F.explode(reasons).alias("reason"))
    return tagged.groupBy("id", "reason").agg(
        F.min("code_insee").alias("code_insee"), F.min("code_departement").alias("code_departement")
    )


def quality_by_department(anomalies: DataFrame, staged: DataFrame) -> DataFrame:
    """Anomalous ids per department and reason, against the department's distinct ids."""
    per_reason = anomalies.groupBy("code_departement", "reason").agg(F.count_distinct("id").alias("ids"))
    dept_ids = (
        staged.where(F.col("id").isNotNull())
        .groupBy("code_departement")
        .agg(F.count_distinct("id").alias("department_ids"))
    )
    joined = per_reason.join(dept_ids, per_reason["code_departement"].eqNullSafe(dept_ids["code_departement"]), "left")
    return joined.select(
        per_reason["code_departement"],
        "reason",
        "ids",
        F.coalesce("department_ids", F.lit(0)).alias("department_ids"),
        F.try_divide(F.col("ids").cast("double"), F.col("department_ids")).alias("share"),
    )


def duplicate_rank_order() -> list:
    cert = F.col("certification_commune")
    geo = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return [
        F.when(cert, 0).when(~cert, 1).otherwise(2).asc(),
        F.when(geo, 0).otherwise(1).asc(),
        F.col("id").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in SOURCE_COLUMNS],
    ]


RANK_GROUP = DUPLICATE_KEY + ["rep"]


def _split_duplicates(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that are a duplicate group of their own, rows that may have company)."""
    groupable = F.lit(True)
    for f in DUPLICATE_KEY:
        groupable = groupable & F.col(f).isNotNull()
    return split_by_repeats(staged, F.when(groupable, F.xxhash64(*RANK_GROUP)))


def rank_duplicates_full(staged: DataFrame) -> DataFrame:
    """Staged rows with group_size, rank_in_group and keep_id (all staged columns kept).

    Rows missing one of the four key fields form groups of one. Only rows that may share
    their key are sorted. Their ranks come from a range-partitioned sort, so a very large
    duplicate group is numbered by many tasks; sizes and the row to keep are plain
    aggregates with partial merging.
    """
    alone, grouped = _split_duplicates(staged)
    singles = alone.select(
        "*",
        F.lit(1).cast("long").alias("group_size"),
        F.lit(1).alias("rank_in_group"),
        F.col("id").alias("keep_id"),
    )
    ranked = rank_within_groups(grouped, RANK_GROUP, duplicate_rank_order(), "_rank")
    best = grouped.groupBy(*RANK_GROUP).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(_keep_key([]))["_id"].alias("keep_id"),
    )
    renamed = best.select(*[F.col(c).alias(f"_b_{c}") for c in RANK_GROUP], "group_size", "keep_id")
    cond = None
    for c in RANK_GROUP:
        e = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        cond = e if cond is None else cond & e
    joined = ranked.join(renamed, cond, "inner").select(
        *staged.columns, "group_size", F.col("_rank").cast("int").alias("rank_in_group"), "keep_id"
    )
    return joined.unionByName(singles)


def rank_duplicates(staged: DataFrame) -> DataFrame:
    """Each staged row's rank in its duplicate group and the id the group keeps."""
    return rank_duplicates_full(staged).select(
        "id", "numero", "rep", "nom_voie", "code_postal", "nom_commune", "group_size", "rank_in_group", "keep_id"
    )


def _keep_key(columns: list[str]) -> Column:
    """Struct whose minimum is the row a duplicate group keeps, carrying ``columns``."""
    cert = F.col("certification_commune")
    geo = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return F.struct(
        F.when(cert, 0).when(~cert, 1).otherwise(2).alias("_c"),
        F.when(geo, 0).otherwise(1).alias("_g"),
        F.col("id").isNull().alias("_idnull"),
        F.col("id").alias("_id"),
        *[F.col(c).alias(f"_s{i}") for i, c in enumerate(SOURCE_COLUMNS)],
        *[F.col(c).alias(c) for c in columns],
    )


def deduplicate_addresses(staged: DataFrame) -> DataFrame:
    """One staged row per duplicate group (the one to keep) plus every ungroupable row.

    The kept row is a ``min`` over the keep order, merged partially on every task, so
    even a group holding a third of all rows never gathers in one place. Rows that are
    alone with their key take no part in it.
    """
    alone, grouped = _split_duplicates(staged)
    cols = staged.columns
    kept = grouped.groupBy(*RANK_GROUP).agg(F.min(_keep_key(cols)).alias("_w")).select(*[F.col(f"_w.{c}").alias(c) for c in cols])
    return kept.unionByName(alone)
