"""Profiling and model discovery: what the raw file holds and which rules it obeys.

Per-column measures use one of two shapes. Counts that need no distinct values are one
global aggregate (one row per task goes to the final merge). Exact distinct counts
stack (column, value) pairs and aggregate them partially first, so repeated values
collapse on each task before a single shuffle, instead of one distinct aggregate per
column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresko.functions.text import clean_text, is_blank
from adresko.plans.repeats import split_by_repeats
from adresko.schema import REGISTRY_COLUMNS, REGISTRY_KEYS


def _count():
    return F.count(F.lit(1))


def _stack(df: DataFrame, columns: list[str], value=lambda c: F.col(c)) -> DataFrame:
    """(position, column_name, value) for every cell of ``columns``."""
    cells = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), value(c).alias("value"))
            for i, c in enumerate(columns)
        ]
    )
    return df.select(F.inline(cells))


def _positions(spark, columns: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(columns)], "position int, column_name string"
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: filled count, exact distinct count, min/max value and min/max length."""
    cols = raw.columns
    per_value = (
        _stack(raw, cols, lambda c: F.col(c).cast("string"))
        .where(F.col("value").isNotNull())
        .groupBy("position", "column_name", "value")
        .agg(_count().alias("n"))
    )
    stats = per_value.groupBy("position", "column_name").agg(
        F.sum("n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    return _positions(raw.sparkSession, cols).join(stats, ["position", "column_name"], "left").select(
        "position",
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "min_value",
        "max_value",
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def profile_columns_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The column profile in one pass, with a HyperLogLog++ distinct estimate per column.

    Cells are stacked as (column, value) and grouped by column, so every task folds its
    rows into one small sketch and one min/max per column and only those partial results
    are shuffled: no value is shuffled, and no task holds one row with every column's
    sketch side by side.
    """
    cols = raw.columns
    stats = (
        _stack(raw, cols, lambda c: F.col(c).cast("string"))
        .groupBy("position", "column_name")
        .agg(
            F.count("value").alias("non_null"),
            F.approx_count_distinct("value", rsd).alias("approx_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    return _positions(raw.sparkSession, cols).join(stats, ["position", "column_name"], "left").select(
        "position",
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("approx_distinct", F.lit(0)).cast("double").alias("approx_distinct"),
        "min_value",
        "max_value",
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


INTEGER_PATTERN = "^-?(0|[1-9][0-9]*)$"
DECIMAL_PATTERN = "^-?(0|[1-9][0-9]*)[.][0-9]+$"


def infer_column_types(raw: DataFrame) -> DataFrame:
    """Narrowest of empty, integer, decimal or text that fits every trimmed value."""
    cols = raw.columns
    aggs = []
    for c in cols:
        v = clean_text(F.col(c).cast("string"))
        is_int = v.rlike(INTEGER_PATTERN) & v.try_cast("long").isNotNull()
        is_dec = v.rlike(DECIMAL_PATTERN) & ~is_int
        aggs += [
            F.count(v).alias(f"{c}__nn"),
            F.count_if(is_int).alias(f"{c}__int"),
            F.count_if(is_dec).alias(f"{c}__dec"),
        ]
    one = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nn").alias("non_null"),
                F.col(f"{c}__int").alias("integer_count"),
                F.col(f"{c}__dec").alias("decimal_count"),
            )
            for c in cols
        ]
    )
    stacked = one.select(F.inline(rows))
    kind = (
        F.when(F.col("non_null") == 0, F.lit("empty"))
        .when(F.col("integer_count") == F.col("non_null"), F.lit("integer"))
        .when(F.col("integer_count") + F.col("decimal_count") == F.col("non_null"), F.lit("decimal"))
        .otherwise(F.lit("text"))
    )
    return stacked.select(
        "column_name",
        kind.alias("inferred_type"),
        F.col("non_null").cast("long").alias("non_null"),
        F.col("integer_count").cast("long").alias("integer_count"),
        F.col("decimal_count").cast("long").alias("decimal_count"),
    )


def missing_values(raw: DataFrame) -> DataFrame:
    """Per column: rows whose value is NULL or only white space, and their share."""
    cols = raw.columns
    one = raw.agg(*[F.count_if(is_blank(F.col(c).cast("string"))).alias(c) for c in cols], _count().alias("__total"))
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols])
    return one.select("__total", F.inline(rows)).select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        F.col("__total").alias("total"),
        F.try_divide(F.col("missing").cast("double"), F.col("__total")).alias("missing_share"),
    )


def _group_stats(df: DataFrame, key: list[str], name: str) -> DataFrame:
    # Whole rows are compared only where their hash comes twice; the others are groups of one.
    alone, several = split_by_repeats(df, F.xxhash64(*key))
    groups = alone.select(F.lit(1).cast("long").alias("n")).unionByName(several.groupBy(*key).agg(_count().alias("n")).select("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        _count().alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("rows_in_repeated_groups"),
    ).select(
        F.lit(name).alias("key_set"),
        "total_rows",
        "distinct_keys",
        (F.col("total_rows") - F.col("distinct_keys")).alias("surplus_rows"),
        "repeated_groups",
        "rows_in_repeated_groups",
    )


def duplicate_summary(raw: DataFrame) -> DataFrame:
    """Whole repeated rows and repeated ids: total, distinct, surplus and repeated groups."""
    return _group_stats(raw, raw.columns, "all_columns").unionByName(_group_stats(raw, ["id"], "id"))


CANDIDATE_KEYS = [
    ["id"],
    ["id_fantoir", "numero", "rep"],
    ["code_insee", "nom_voie", "numero", "rep"],
    ["code_insee", "id_voie", "numero", "rep"],
    ["lon", "lat"],
]


def candidate_keys(staged: DataFrame, candidates: list[list[str]] | None = None) -> DataFrame:
    """For each column set: rows with a NULL part, distinct and repeated values, key or not."""
    out = None
    for cols in candidates or CANDIDATE_KEYS:
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        flagged = staged.select(*cols, any_null.alias("_null"))
        groups = flagged.groupBy("_null", *cols).agg(_count().alias("n"))
        row = groups.agg(
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.count_if(~F.col("_null")).alias("distinct_values"),
            F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("long")
            .alias("repeated_rows"),
        ).select(
            F.lit(",".join(cols)).alias("candidate"),
            "null_rows",
            "distinct_values",
            "repeated_rows",
            ((F.col("null_rows") == 0) & (F.col("repeated_rows") == 0)).alias("is_key"),
        )
        out = row if out is None else out.unionByName(row)
    return out


FUNCTIONAL_DEPENDENCIES = [
    ("code_insee", "nom_commune"),
    ("code_insee", "code_postal"),
    ("code_postal", "code_insee"),
    ("code_insee", "libelle_acheminement"),
    ("id_voie", "nom_voie"),
    ("id_fantoir", "nom_voie"),
    ("nom_voie", "nom_afnor"),
    ("id", "numero"),
]


def functional_dependencies(staged: DataFrame, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """How far each dependency A -> B holds: violating A values, rows to remove, g3 error.

    All dependencies are stacked into (dependency, a, b) cells and measured by the same
    three aggregations, so the data is shuffled three times in all, not per dependency.
    """
    deps = pairs or FUNCTIONAL_DEPENDENCIES
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("dep"),
                F.col(a).cast("string").alias("a"),
                F.col(b).cast("string").alias("b"),
            )
            for i, (a, b) in enumerate(deps)
        ]
    )
    stacked = staged.select(F.inline(cells)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    per_ab = stacked.groupBy("dep", "a", "b").agg(_count().alias("n"))
    per_a = per_ab.groupBy("dep", "a").agg(
        F.sum("n").alias("rows"), F.max("n").alias("top"), _count().alias("nb")
    )
    per_dep = per_a.groupBy("dep").agg(
        F.sum("rows").alias("rows"),
        _count().alias("determinant_values"),
        F.count_if(F.col("nb") >= 2).alias("violating_values"),
        F.sum(F.col("rows") - F.col("top")).alias("rows_to_remove"),
    )
    names = staged.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(deps)], "dep int, determinant string, dependent string"
    )
    return names.join(per_dep, "dep", "left").select(
        "determinant",
        "dependent",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("determinant_values", F.lit(0)).cast("long").alias("determinant_values"),
        F.coalesce("violating_values", F.lit(0)).cast("long").alias("violating_values"),
        F.coalesce("rows_to_remove", F.lit(0)).cast("long").alias("rows_to_remove"),
        F.try_divide(F.col("rows_to_remove").cast("double"), F.col("rows")).alias("g3"),
    )


RELATIONSHIPS = [
    ("code_insee", "code_postal"),
    ("code_insee", "id_voie"),
    ("id_voie", "id"),
    ("id", "parcel"),
]


def relationship_cardinality(staged: DataFrame) -> DataFrame:
    """Fan-out both ways for each relationship of the model, classed 1:1, 1:N, N:1 or N:M."""
    parts = []
    for i, (left, right) in enumerate(RELATIONSHIPS):
        if right == "parcel":
            p = staged.select(F.col(left).alias("l"), F.explode("cad_parcelles").alias("r"))
        else:
            p = staged.select(F.col(left).alias("l"), F.col(right).alias("r"))
        parts.append(p.where(F.col("l").isNotNull() & F.col("r").isNotNull()).select(F.lit(i).alias("rel"), "l", "r"))
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    pairs = pairs.distinct()
    per_left = pairs.groupBy("rel", "l").agg(_count().alias("n")).groupBy("rel").agg(
        F.sum("n").alias("pairs"), F.min("n").alias("min_rpl"), F.max("n").alias("max_rpl")
    )
    per_right = pairs.groupBy("rel", "r").agg(_count().alias("n")).groupBy("rel").agg(
        F.min("n").alias("min_lpr"), F.max("n").alias("max_lpr")
    )
    names = staged.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(RELATIONSHIPS)], "rel int, left_column string, right_column string"
    )
    j = names.join(per_left, "rel", "left").join(per_right, "rel", "left")
    lside = F.when(F.col("max_lpr") > 1, "N").otherwise("1")
    rside = F.when(F.col("max_rpl") > 1, "N").otherwise("1")
    card = F.concat(lside, F.lit(":"), rside)
    return j.select(
        "left_column",
        "right_column",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.col("min_rpl").cast("long").alias("min_right_per_left"),
        F.col("max_rpl").cast("long").alias("max_right_per_left"),
        F.col("min_lpr").cast("long").alias("min_left_per_right"),
        F.col("max_lpr").cast("long").alias("max_left_per_right"),
        F.when(card == "N:N", F.lit("N:M")).otherwise(card).alias("cardinality"),
    )


# Business rule of each registry column, for the data dictionary.
COLUMN_RULES = {
    "code_insee": "Commune code, five characters with leading zeros, 2A/2B in Corsica.",
    "nom_commune": "Most frequent name of the commune in the source file.",
    "code_departement": "Department: first two characters of the commune code, three overseas.",
    "code_insee_ancienne_commune": "Code of a former commune merged into this one.",
    "nom_ancienne_commune": "Most frequent name of the former commune.",
    "code_postal": "Postal code as text, leading zero kept.",
    "libelle_acheminement": "Postal routing label, most frequent for the pair.",
    "address_rows_count": "Source rows carrying the commune and postal code pair.",
    "id_voie": "Street key: commune code and the street code of the address id.",
    "id_fantoir": "Land-tax street code, most frequent for the street.",
    "nom_voie": "Most frequent spelling of the street name.",
    "nom_afnor": "Standardised label, most frequent among rows with the chosen name.",
    "type_voie": "Street type from the leading words of the folded name.",
    "source_nom_voie": "Provenance of the street name.",
    "id": "Address key: commune, street code, five-digit number, optional suffix.",
    "numero": "House number, digits only.",
    "rep": "Number suffix such as bis or ter.",
    "x": "Projected easting in metres.",
    "y": "Projected northing in metres.",
    "lon": "Longitude in degrees, within [-180, 180].",
    "lat": "Latitude in degrees, within [-90, 90].",
    "type_position": "What the point marks.",
    "source_position": "Provenance of the point.",
    "alias": "Alternative name.",
    "nom_ld": "Locality name.",
    "certification_commune": "Whether the commune certified the address.",
    "created_at": "When the address entered the register (UTC).",
    "updated_at": "When the address last changed (UTC).",
    "id_parcelle": "Land parcel id, fourteen characters.",
}


def _key_role(table: str, column: str) -> str:
    keys = REGISTRY_KEYS[table]
    if column in keys:
        return "primary key" if len(keys) == 1 else "part of primary key"
    if column in ("code_insee", "id_voie", "id", "code_insee_ancienne_commune", "code_postal"):
        return "foreign key"
    return ""


def column_stats(df: DataFrame) -> DataFrame:
    """(column_name, rows, non_null, distinct_count) of every column, values stacked as text."""
    per_value = (
        _stack(df, df.columns, lambda c: F.col(c).cast("string"))
        .groupBy("column_name", "value")
        .agg(_count().alias("n"))
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("non_null"),
        F.count("value").alias("distinct_count"),
    )


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, key role, rule, fill rate and distinct count."""
    spark = next(iter(tables.values())).sparkSession
    out = None
    for name, df in tables.items():
        cols = REGISTRY_COLUMNS.get(name, df.columns)
        t = df.select(*cols)
        meta = spark.createDataFrame(
            [
                (
                    name,
                    f.name,
                    f.dataType.simpleString(),
                    _key_role(name, f.name) if name in REGISTRY_KEYS else "",
                    COLUMN_RULES.get(f.name, ""),
                )
                for f in t.schema.fields
            ],
            "table_name string, column_name string, data_type string, key_role string, rule string",
        )
        part = meta.join(column_stats(t), "column_name", "left").select(
            "table_name",
            "column_name",
            "data_type",
            "key_role",
            "rule",
            F.try_divide(F.col("non_null").cast("double"), F.col("rows")).alias("fill_rate"),
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _value_bytes(c: Column, dtype: str) -> Column:
    if dtype == "string":
        return F.octet_length(c)
    if dtype in ("int", "integer"):
        return F.when(c.isNotNull(), F.lit(4))
    if dtype in ("bigint", "double", "timestamp"):
        return F.when(c.isNotNull(), F.lit(8))
    if dtype == "boolean":
        return F.when(c.isNotNull(), F.lit(1))
    if dtype.startswith("array"):
        return F.aggregate(c, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0)))
    return F.octet_length(c.cast("string"))


def footprint(df: DataFrame, name: str) -> DataFrame:
    """Rows, non-NULL cells and value bytes of one table."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    filled = sum((F.col(c).isNotNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    size = sum(
        (F.coalesce(_value_bytes(F.col(c), types[c]).cast("long"), F.lit(0).cast("long")) for c in df.columns),
        F.lit(0).cast("long"),
    )
    return df.agg(
        _count().alias("rows"),
        F.coalesce(F.sum(filled), F.lit(0)).cast("long").alias("filled_cells"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("value_bytes"),
    ).select(F.lit(name).alias("table_name"), "rows", "filled_cells", "value_bytes")


def normalization_footprint(staged: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Size of the flat staged rows against each registry table and the registry total."""
    parts = [footprint(staged, "flat")]
    regs = [footprint(df.select(*REGISTRY_COLUMNS[n]), n) for n, df in tables.items()]
    union = parts[0]
    for p in regs:
        union = union.unionByName(p)
    reg_union = regs[0]
    for p in regs[1:]:
        reg_union = reg_union.unionByName(p)
    total = reg_union.agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("filled_cells").cast("long").alias("filled_cells"),
        F.sum("value_bytes").cast("long").alias("value_bytes"),
    ).select(F.lit("registry_total").alias("table_name"), "rows", "filled_cells", "value_bytes")
    return union.unionByName(total)
