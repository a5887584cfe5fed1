"""Lookups and aggregate reports over staged rows or the flat registry.

Counts group communes by code, never by name, since names repeat across the country.
Aggregations are partial-then-final, so skewed communes or postal codes shrink to one
row per task before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresko.functions.text import fold_text
from adresko.operators.model import build_communes
from adresko.plans.ordering import rank_within_groups
from adresko.schema import ESSENTIAL_FIELDS


def _count():
    return F.count(F.lit(1))


def count_by_commune_and_type(flat: DataFrame) -> DataFrame:
    """Addresses per (commune code, street type); NULL type is its own group.

    The registry has one name per commune code, so the name can be part of the key. That
    keeps the count a hash aggregation; a maximum of strings would sort every address.
    """
    return flat.groupBy("code_insee", "nom_commune", "type_voie").agg(_count().alias("address_count"))


def count_subtotals(flat: DataFrame) -> DataFrame:
    """Per-commune and per-type subtotals and the grand total, from one grouping-sets pass."""
    g = flat.groupingSets([["code_insee"], ["type_voie"], []], "code_insee", "type_voie").agg(
        F.grouping_id().alias("gid"), _count().alias("address_count")
    )
    level = (
        F.when(F.col("gid") == 1, F.lit("commune"))
        .when(F.col("gid") == 2, F.lit("type"))
        .otherwise(F.lit("all"))
    )
    return g.select(level.alias("level"), "code_insee", "type_voie", "address_count")


def distinct_communes(staged: DataFrame) -> DataFrame:
    """Code and chosen name of every commune present."""
    return build_communes(staged).select("code_insee", "nom_commune")


DUPLICATE_KEY = ["numero", "nom_voie", "code_postal", "nom_commune"]


def exact_duplicates(staged: DataFrame, include_rep: bool = False) -> DataFrame:
    """Groups of rows sharing number, street name, postal code and commune name (NULL = NULL).

    Groups are counted first; ids are only collected for groups held by several rows.
    """
    key = DUPLICATE_KEY + (["rep"] if include_rep else [])
    repeated = staged.groupBy(*key).agg(_count().alias("row_count")).where(F.col("row_count") > 1)
    repeated = repeated.select("row_count", *(F.col(c).alias(f"_{c}") for c in key))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    grouped = staged.select("id", *key).join(repeated, same).groupBy(*key, "row_count").agg(
        F.array_sort(F.collect_list("id")).alias("ids")
    )
    rep = F.col("rep") if include_rep else F.lit(None).cast("string").alias("rep")
    return grouped.select(*DUPLICATE_KEY, rep, "row_count", "ids")


def high_volume_postal_codes(staged: DataFrame, threshold: int = 10000) -> DataFrame:
    """Postal codes with strictly more rows than ``threshold``, with their commune count."""
    return (
        staged.where(F.col("code_postal").isNotNull())
        .groupBy("code_postal")
        .agg(_count().alias("address_count"), F.count_distinct("code_insee").alias("communes"))
        .where(F.col("address_count") > threshold)
    )


def average_addresses(flat: DataFrame) -> DataFrame:
    """Mean addresses per commune, per type, per (commune, type), and per commune by type.

    All four read the (commune, type) counts, so the address table is shuffled once.
    """
    pairs = flat.groupBy("code_insee", "type_voie").agg(_count().alias("n"))
    null_type = F.lit(None).cast("string").alias("type_voie")
    per_commune = pairs.groupBy("code_insee").agg(F.sum("n").alias("n")).agg(
        F.count(F.lit(1)).alias("groups"), F.avg("n").alias("mean_addresses")
    ).select(F.lit("commune").alias("per"), null_type, "groups", "mean_addresses")
    per_type = pairs.groupBy("type_voie").agg(F.sum("n").alias("n")).agg(
        F.count(F.lit(1)).alias("groups"), F.avg("n").alias("mean_addresses")
    ).select(F.lit("type").alias("per"), null_type, "groups", "mean_addresses")
    per_pair = pairs.agg(F.count(F.lit(1)).alias("groups"), F.avg("n").alias("mean_addresses")).select(
        F.lit("pair").alias("per"), null_type, "groups", "mean_addresses"
    )
    by_type = pairs.groupBy("type_voie").agg(
        F.count(F.lit(1)).alias("groups"), F.avg("n").alias("mean_addresses")
    ).select(F.lit("commune_by_type").alias("per"), "type_voie", "groups", "mean_addresses")
    out = per_commune.unionByName(per_type).unionByName(per_pair).unionByName(by_type)
    # An empty table has no groups at all: drop the all-NULL rows a global aggregate gives.
    return out.where(F.col("groups") > 0)


def _completeness_aggs() -> list:
    all_four = F.lit(True)
    for f in ESSENTIAL_FIELDS:
        all_four = all_four & F.col(f).isNotNull()
    return [F.count(f).alias(f) for f in ESSENTIAL_FIELDS] + [
        F.count_if(all_four).alias("all"),
        _count().alias("total"),
    ]


def _completeness_rows(agg: DataFrame, keys: list[str]) -> DataFrame:
    fields = ESSENTIAL_FIELDS + ["all"]
    stacked = agg.select(
        *keys,
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])
        ).alias("s"),
    )
    return stacked.select(
        *keys,
        F.col("s.field").alias("field"),
        F.col("s.filled").alias("filled"),
        "total",
        F.try_divide(F.col("s.filled").cast("double"), F.col("total")).alias("share"),
    )


def essential_completeness(staged: DataFrame) -> DataFrame:
    """Filled count and share of number, street, postal code, commune, and all four."""
    return _completeness_rows(staged.agg(*_completeness_aggs()), [])


def completeness_by_department(staged: DataFrame) -> DataFrame:
    """essential_completeness per department."""
    agg = staged.groupBy("code_departement").agg(*_completeness_aggs())
    return _completeness_rows(agg, ["code_departement"])


def commune_address_order() -> list:
    return [
        F.col("numero").asc_nulls_last(),
        F.col("rep").asc_nulls_first(),
        F.col("nom_voie").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]


def addresses_of_commune(flat: DataFrame, code_insee: str) -> DataFrame:
    """A commune's addresses, by a filter that the row-group statistics of a clustered table can use."""
    return flat.where(F.col("code_insee") == F.lit(code_insee)).select("id", "numero", "rep", "nom_voie", "code_postal")


def commune_addresses(flat: DataFrame, code_insee: str) -> DataFrame:
    """A commune's addresses by house number, suffix, street and id, with their position.

    Positions come from a range-partitioned sort, so a very large commune is numbered by
    many tasks.
    """
    ranked = rank_within_groups(addresses_of_commune(flat, code_insee), [], commune_address_order(), "position")
    return ranked.select("position", "id", "numero", "rep", "nom_voie", "code_postal")


def top_communes(flat: DataFrame, n: int = 10) -> DataFrame:
    """The n communes with most addresses; ties go to the smaller code."""
    counts = flat.groupBy("code_insee", "nom_commune").agg(_count().alias("address_count"))
    top = counts.orderBy(F.col("address_count").desc(), F.col("code_insee").asc()).limit(n)
    w = Window.orderBy(F.col("address_count").desc(), F.col("code_insee").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "code_insee", "nom_commune", "address_count"
    )


def search_street_keyword(staged: DataFrame, keyword: str = "église") -> DataFrame:
    """Rows whose folded street name contains the folded keyword, taken literally.

    A keyword that folds to nothing is an error: it raises ValueError.
    """
    spark = staged.sparkSession
    folded = spark.range(1).select(fold_text(F.lit(keyword)).alias("k")).first()["k"]
    if not folded:
        raise ValueError(f"keyword {keyword!r} has no letters or digits")
    return staged.where(F.instr(fold_text("nom_voie"), folded) > 0).select(
        "id", "numero", "rep", "nom_voie", "code_postal", "code_insee", "nom_commune"
    )


def commune_summary(flat: DataFrame) -> DataFrame:
    """One overview row per commune."""
    complete = F.lit(True)
    for f in ESSENTIAL_FIELDS:
        complete = complete & F.col(f).isNotNull()
    geo = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return flat.groupBy("code_insee").agg(
        F.max("nom_commune").alias("nom_commune"),
        F.max("code_departement").alias("code_departement"),
        _count().alias("addresses"),
        F.count_distinct("id_voie").alias("streets"),
        F.count_distinct("code_postal").alias("postal_codes"),
        F.avg(geo.cast("double")).alias("geolocated_share"),
        F.avg(F.coalesce(F.col("certification_commune"), F.lit(False)).cast("double")).alias("certified_share"),
        F.avg(complete.cast("double")).alias("complete_share"),
    )


def street_summary(flat: DataFrame) -> DataFrame:
    """One overview row per street; parcels are counted from the exploded parcel lists."""
    streets = flat.where(F.col("id_voie").isNotNull())
    main = streets.groupBy("id_voie").agg(
        F.max("code_insee").alias("code_insee"),
        F.max("nom_voie").alias("nom_voie"),
        F.max("type_voie").alias("type_voie"),
        _count().alias("addresses"),
        F.min("numero").alias("min_numero"),
        F.max("numero").alias("max_numero"),
        F.count_if(F.col("lon").isNotNull() & F.col("lat").isNotNull()).alias("geolocated"),
    )
    parcels = (
        streets.select("id_voie", F.explode("cad_parcelles").alias("p"))
        .groupBy("id_voie")
        .agg(F.count_distinct("p").alias("parcels"))
    )
    return main.join(parcels, "id_voie", "left").select(
        "id_voie",
        "code_insee",
        "nom_voie",
        "type_voie",
        "addresses",
        "min_numero",
        "max_numero",
        F.coalesce("parcels", F.lit(0)).alias("parcels"),
        "geolocated",
    )


def shared_parcels(links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Parcels linked to two or more addresses, with those addresses and their communes."""
    counts = links.groupBy("id_parcelle").agg(_count().alias("address_count")).where(F.col("address_count") >= 2)
    shared = links.join(counts.select("id_parcelle"), "id_parcelle", "left_semi")
    with_commune = shared.join(addresses.select("id", "code_insee"), "id", "left")
    return with_commune.groupBy("id_parcelle").agg(
        _count().alias("address_count"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count_distinct("code_insee").alias("communes"),
    )


def _name_conflicts(staged: DataFrame, key: str, name: str) -> DataFrame:
    per_name = (
        staged.where(F.col(key).isNotNull() & F.col(name).isNotNull())
        .groupBy(key, name)
        .agg(_count().alias("n"))
    )
    return (
        per_name.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col(name).alias("v"))).alias("w"),
            F.array_sort(F.collect_list(name)).alias("variants"),
            F.sum("n").alias("total"),
        )
        .where(F.col("spellings") >= 2)
        .select(
            key,
            "spellings",
            F.col("w.v").alias("chosen"),
            "variants",
            (F.col("total") + F.col("w.neg")).alias("rows_not_chosen"),
        )
    )


def street_name_conflicts(staged: DataFrame) -> DataFrame:
    """Streets spelled several ways, with the kept spelling and the rows that lose theirs."""
    c = _name_conflicts(staged, "id_voie", "nom_voie")
    return c.select(
        "id_voie",
        F.substring_index("id_voie", "_", 1).alias("code_insee"),
        "spellings",
        "chosen",
        "variants",
        "rows_not_chosen",
    )


def commune_name_conflicts(staged: DataFrame) -> DataFrame:
    """Commune codes carrying several names, with the kept name."""
    return _name_conflicts(staged, "code_insee", "nom_commune")


def former_commune_counts(former: DataFrame, flat: DataFrame) -> DataFrame:
    """Addresses per former commune, with the commune that absorbed it."""
    keys = ["code_insee", "code_insee_ancienne_commune"]
    counts = flat.where(F.col("code_insee_ancienne_commune").isNotNull()).groupBy(*keys).agg(
        _count().alias("addresses")
    )
    return former.join(counts, keys, "left").select(
        *keys, "nom_ancienne_commune", F.coalesce("addresses", F.lit(0)).alias("addresses")
    )


def approx_department_counts(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per department: exact rows and HyperLogLog++ estimates of distinct ids, streets, communes."""
    return staged.groupBy("code_departement").agg(
        _count().alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_addresses"),
        F.approx_count_distinct("id_voie", rsd).cast("double").alias("approx_streets"),
        F.approx_count_distinct("code_insee", rsd).cast("double").alias("approx_communes"),
    )


def postal_pair_coverage(staged: DataFrame, postal_ref: DataFrame) -> DataFrame:
    """Observed and official (commune, postal code) pairs: matched, unused or unknown."""
    keys = ["code_insee", "code_postal"]
    observed = (
        staged.where(F.col("code_insee").isNotNull() & F.col("code_postal").isNotNull())
        .groupBy(*keys)
        .agg(_count().alias("address_rows_count"))
        .withColumn("_obs", F.lit(True))
    )
    ref = postal_ref.select(*keys).distinct().withColumn("_ref", F.lit(True))
    both = observed.join(ref, keys, "full_outer")
    status = (
        F.when(F.col("_obs") & F.col("_ref"), F.lit("matched"))
        .when(F.col("_ref"), F.lit("unused"))
        .otherwise(F.lit("unknown"))
    )
    return both.select(*keys, status.alias("status"), F.coalesce("address_rows_count", F.lit(0)).alias("address_rows_count"))


def multi_commune_postal_codes(postal_ref: DataFrame, addresses: DataFrame) -> DataFrame:
    """Official postal codes of two or more communes, with each commune's addresses under the code.

    Pairs found only among the addresses are errors and make no code shared.
    """
    keys = ["code_postal", "code_insee"]
    pairs = postal_ref.groupBy(*keys).agg(F.min("nom_commune").alias("nom_commune"))
    shared = pairs.groupBy("code_postal").agg(_count().alias("communes")).where("communes >= 2")
    counts = addresses.groupBy(*keys).agg(_count().alias("addresses"))
    return pairs.join(shared, "code_postal").join(counts, keys, "left").select(
        *keys, "nom_commune", "communes", F.coalesce("addresses", F.lit(0)).alias("addresses")
    )
