"""Changes to the register: validation, upsert, insert, renames, deletion, timestamps.

Every change job takes a batch of changes and returns the next registry plus one
outcome row per change, as set-based joins and aggregations: no per-row procedure and
no driver loop. The latest change per address is a ``max`` over (time, sequence)
with partial aggregation, so an address edited very often still costs one candidate
per task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresko.functions.geo import gps_reason
from adresko.functions.text import department_code, fold_text, street_type, trim_ws
from adresko.operators.model import (
    Registry,
    build_communes,
    build_former_communes,
    build_postal_links,
    build_streets,
    denormalize,
    normalize,
    parcels_per_address,
    rejected_rows,
    ts_literal,
)
from adresko.operators.quality import outside_box
from adresko.plans.key_marks import split_by_keys
from adresko.plans.ordering import rank_within_groups, running_max_before
from adresko.plans.repeats import split_by_repeats
from adresko.schema import (
    ADDRESS_COLUMNS,
    ADDRESS_COMPARED_COLUMNS,
    ESSENTIAL_FIELDS,
    PARCEL_LINK_COLUMNS,
    REGISTRY_COLUMNS,
    REGISTRY_KEYS,
)
from adresko.session import written

DEFAULT_CHANGE_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

VALIDATION_REASONS = [
    "missing_id",
    "missing_code_insee",
    "gps_missing",
    "gps_out_of_range",
    "outside_department",
    "postal_missing",
    "postal_mismatch",
]


def distinct_changes(changes: DataFrame, key: str = "change_seq") -> DataFrame:
    """One row per change: replayed copies share their sequence number and collapse."""
    alone, several = split_by_repeats(changes, F.xxhash64(key))
    return alone.unionByName(several.dropDuplicates([key]))


def validate_changes(staged_changes: DataFrame, postal_ref: DataFrame, boxes: DataFrame) -> DataFrame:
    """Staged changes with ``accepted`` and every failed reason, in a fixed order.

    The postal pairs and department boxes are reference tables of bounded size (one row
    per official pair, one per department); the boxes are broadcast, the pairs are left
    to adaptive execution to broadcast after measuring them.
    """
    ref = postal_ref.select("code_insee", "code_postal").distinct().withColumn("_pair_known", F.lit(True))
    b = F.broadcast(
        boxes.select(
            F.col("code_departement").alias("_box_dep"), "min_lon", "max_lon", "min_lat", "max_lat"
        )
    )
    rows = staged_changes.join(
        b, F.col("code_departement") == F.col("_box_dep"), "left"
    ).join(ref, ["code_insee", "code_postal"], "left")
    gps = gps_reason("lon", "lat")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("id").isNull(), F.lit("missing_id")),
            F.when(F.col("code_insee").isNull(), F.lit("missing_code_insee")),
            gps,
            F.when(gps.isNull() & F.col("_box_dep").isNotNull() & outside_box(), F.lit("outside_department")),
            F.when(F.col("code_postal").isNull(), F.lit("postal_missing")),
            F.when(F.col("code_postal").isNotNull() & F.col("_pair_known").isNull(), F.lit("postal_mismatch")),
        )
    )
    out = rows.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    return out.select(*staged_changes.columns, "accepted", "reasons")


def latest_per_id(accepted: DataFrame, ts: str, seq: str) -> DataFrame:
    """The winning change of each id: greatest (ts, seq)."""
    cols = accepted.columns
    return (
        accepted.groupBy("id")
        .agg(F.max(F.struct(F.col(ts).alias("_ts"), F.col(seq).alias("_seq"), *[F.col(c) for c in cols if c != "id"])).alias("w"))
        .select("id", *[F.col(f"w.{c}").alias(c) for c in cols if c != "id"])
    )


def _possibly_with(reg: Registry, keys: DataFrame) -> Registry:
    """The register with only those addresses and parcel links whose id may be among the keys."""
    return reg.replace(**{t: split_by_keys(reg.tables()[t], keys, "id")[1] for t in ("adresse", "adresse_parcelle")})


def _flat_compare_view(reg: Registry) -> DataFrame:
    """Per registry address: the compared columns, with parcels as a sorted array."""
    parcels = parcels_per_address(reg.adresse_parcelle)
    return reg.adresse.join(parcels, "id", "left").withColumn(
        "cad_parcelles", F.coalesce("cad_parcelles", F.array().cast("array<string>"))
    )


def _same(cols: list[str], left: str, right: str) -> Column:
    c = F.lit(True)
    for x in cols:
        c = c & F.col(f"{left}.{x}").eqNullSafe(F.col(f"{right}.{x}"))
    return c


def add_missing_parents(reg: Registry, rows: DataFrame) -> Registry:
    """Add communes, former communes, postal pairs and streets that ``rows`` need.

    Parents are built from the rows with the usual rules and only keys absent from the
    registry are added; existing rows are left alone.
    """

    tables = reg.tables()
    needed = {
        "commune": build_communes(rows),
        "ancienne_commune": build_former_communes(rows),
        "commune_code_postal": build_postal_links(rows),
        "voie": build_streets(rows),
    }
    for table, built in needed.items():
        new = built.join(tables[table].select(*REGISTRY_KEYS[table]), REGISTRY_KEYS[table], "left_anti").select(*REGISTRY_COLUMNS[table])
        reg = reg.replace(**{table: tables[table].select(*REGISTRY_COLUMNS[table]).unionByName(new)}).touching(new, table)
    return reg


def apply_address_rows(reg: Registry, winners: DataFrame, outcome: DataFrame, at: Column) -> Registry:
    """Replace or insert the addresses in ``winners`` (staged change rows, one per id).

    ``outcome`` maps id to 'inserted', 'updated' or 'unchanged'; inserted rows get both
    dates, updated rows keep created_at and move updated_at, unchanged rows stay as is.
    Addresses that no change can concern are not moved.
    """
    real = written(winners.join(outcome.where(F.col("outcome").isin("inserted", "updated")), "id", "inner"), "real-changes")
    others, possible = split_by_keys(reg.adresse, real, "id")
    other_links, possible_links = split_by_keys(reg.adresse_parcelle, real, "id")
    before = possible.select("id", F.col("created_at").alias("_old_created"), F.col("code_departement").alias("_left"))
    changed = written(real.join(before, "id", "left"), "changed-addresses")
    new_rows = changed.select(
        *[c for c in ADDRESS_COLUMNS if c not in ("created_at", "updated_at")],
        F.when(F.col("outcome") == "inserted", at).otherwise(F.col("_old_created")).alias("created_at"),
        at.alias("updated_at"),
    )
    kept = possible.join(changed.select("id"), "id", "left_anti")
    adresse = kept.select(*ADDRESS_COLUMNS).unionByName(new_rows.select(*ADDRESS_COLUMNS))
    links_kept = possible_links.join(changed.select("id"), "id", "left_anti")
    links_new = changed.select("id", F.explode("cad_parcelles").alias("id_parcelle"), "code_departement")
    links = links_kept.select(*PARCEL_LINK_COLUMNS).unionByName(links_new.select(*PARCEL_LINK_COLUMNS))
    # An address can move to another department, which then differs as well as the one it left.
    departments = changed.select(F.explode(F.array_compact(F.array("code_departement", "_left"))).alias("code_departement"))
    with_parents = add_missing_parents(reg, changed.drop("outcome", "_old_created", "_left"))
    merged = with_parents.merged("adresse", others, adresse).merged("adresse_parcelle", other_links, links)
    return merged.touching(departments, "adresse", "adresse_parcelle")


def upsert_changes(
    reg: Registry,
    validated: DataFrame,
    at: dt.datetime | str | Column = DEFAULT_CHANGE_TIME,
    ts: str = "change_ts",
    seq: str = "change_seq",
) -> tuple[Registry, DataFrame]:
    """The insert-or-update procedure over a validated batch.

    Returns the next registry and one outcome per change: 'rejected', 'superseded',
    'inserted', 'updated' or 'unchanged'. ``at`` may be a column of the change rows, so
    each address is stamped with the time of its own winning change.
    """
    stamp = at if isinstance(at, Column) else ts_literal(at)
    accepted = validated.where(F.col("accepted"))
    winners = written(latest_per_id(accepted.drop("accepted", "reasons"), ts, seq), "winning-changes")
    current = _flat_compare_view(_possibly_with(reg, winners)).select("id", *ADDRESS_COMPARED_COLUMNS).alias("cur")
    w = winners.alias("new")
    compared = w.join(current, F.col("new.id") == F.col("cur.id"), "left")
    compared = written(compared.select(
        F.col("new.id").alias("id"),
        F.col(f"new.{seq}").alias("_win_seq"),
        F.when(F.col("cur.id").isNull(), F.lit("inserted"))
        .when(_same(ADDRESS_COMPARED_COLUMNS, "new", "cur"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
        .alias("outcome"),
    ), "outcomes")
    per_change = validated.join(compared, "id", "left").select(
        seq,
        "id",
        ts,
        F.when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col(seq) != F.col("_win_seq"), F.lit("superseded"))
        .otherwise(F.col("outcome"))
        .alias("outcome"),
    )
    new_reg = apply_address_rows(reg, winners, compared.select("id", "outcome"), stamp)
    return new_reg, per_change


def stamp_changes(old: DataFrame, new: DataFrame, at: dt.datetime | str = DEFAULT_CHANGE_TIME) -> DataFrame:
    """Timestamp rule: inserts get both dates, real changes move only updated_at.

    ``old`` has id, the compared columns, created_at and updated_at; ``new`` has id and
    the compared columns. One row per id of ``new``.
    """
    stamp = ts_literal(at)
    o = old.select("id", *ADDRESS_COMPARED_COLUMNS, "created_at", "updated_at").alias("o")
    n = new.select("id", *ADDRESS_COMPARED_COLUMNS).alias("n")
    j = n.join(o, F.col("n.id") == F.col("o.id"), "left")
    change = (
        F.when(F.col("o.id").isNull(), F.lit("inserted"))
        .when(_same(ADDRESS_COMPARED_COLUMNS, "n", "o"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return j.select(F.col("n.id").alias("id"), change.alias("change"), "o.created_at", "o.updated_at").select(
        "id",
        "change",
        F.when(F.col("change") == "inserted", stamp).otherwise(F.col("created_at")).alias("created_at"),
        F.when(F.col("change") == "unchanged", F.col("updated_at")).otherwise(stamp).alias("updated_at"),
    )


def addresses_with_parcels(reg: Registry) -> DataFrame:
    """Registry addresses with their sorted parcel list, for comparisons."""
    return _flat_compare_view(reg)


def insert_addresses(
    reg: Registry, validated: DataFrame, at: dt.datetime | str = DEFAULT_CHANGE_TIME
) -> tuple[Registry, DataFrame]:
    """Insert complete, valid addresses whose id is new; the first change per new id wins."""
    stamp = ts_literal(at)
    known = reg.adresse.select("id").withColumn("_known", F.lit(True))
    v = validated.join(known, "id", "left")
    complete = F.col("numero").isNotNull() & F.col("nom_voie").isNotNull()
    eligible = v.where(F.col("accepted") & complete & F.col("_known").isNull())
    first = eligible.groupBy("id").agg(F.min("change_seq").alias("_first_seq"))
    j = v.join(first, "id", "left")
    outcome = (
        F.when(~F.col("accepted"), F.lit("rejected_invalid"))
        .when(~complete, F.lit("rejected_incomplete"))
        .when(F.col("_known").isNotNull(), F.lit("rejected_existing"))
        .when(F.col("change_seq") == F.col("_first_seq"), F.lit("inserted"))
        .otherwise(F.lit("rejected_existing"))
    )
    per_change = j.select("change_seq", "id", outcome.alias("outcome"))
    inserted = eligible.join(first, (eligible["id"] == first["id"]) & (eligible["change_seq"] == first["_first_seq"]), "left_semi")
    rows = inserted.drop("accepted", "reasons", "_known")
    outcome_ids = rows.select("id", F.lit("inserted").alias("outcome"))
    return apply_address_rows(reg, rows, outcome_ids, stamp), per_change


def _rename_requests(reg: Registry, renames: DataFrame) -> DataFrame:
    """Requests with the trimmed name, the address's current street and checks applied."""
    requested = reg.replace(adresse=split_by_keys(reg.adresse, renames, "id")[1])
    flat = denormalize(requested, ["id", "nom_voie", "id_voie", "code_insee"]).withColumnRenamed("nom_voie", "old_nom_voie")
    r = renames.select(
        "request_id", "id", trim_ws("new_nom_voie").alias("new_nom_voie"), "requested_at"
    )
    j = r.join(flat.withColumn("_known", F.lit(True)), "id", "left")
    has_name = F.coalesce(F.col("new_nom_voie") != "", F.lit(False))
    valid = j.where(F.col("_known").isNotNull() & has_name)
    latest = valid.groupBy("id").agg(F.max(F.struct("requested_at", "request_id")).alias("_w"))
    checked = j.join(latest, "id", "left").withColumn(
        "check",
        F.when(F.col("id").isNull() | F.col("_known").isNull(), F.lit("unknown_id"))
        .when(~has_name, F.lit("empty_name"))
        .when(F.col("request_id") != F.col("_w.request_id"), F.lit("superseded")),
    ).drop("_w")
    return written(checked, "rename-requests")


def _new_street_key(code_insee: Column, name: Column) -> Column:
    """Key of a street created by a rename: commune code, '_h' and a hash of the name."""
    return F.concat(code_insee, F.lit("_h"), F.substring(F.md5(name), 1, 12))


def rename_address_street(
    reg: Registry, renames: DataFrame, at: dt.datetime | str = DEFAULT_CHANGE_TIME
) -> tuple[Registry, DataFrame]:
    """Move single addresses to the street of the new name, creating it when missing."""
    stamp = ts_literal(at)
    req = _rename_requests(reg, renames)
    outcome = F.coalesce(
        F.col("check"),
        F.when(F.col("new_nom_voie") == F.col("old_nom_voie"), F.lit("unchanged")).otherwise(F.lit("applied")),
    )
    req = req.withColumn("outcome", outcome)
    report = req.select("request_id", "id", "outcome", "old_nom_voie", "new_nom_voie")
    applied = req.where(F.col("outcome") == "applied").select("id", "code_insee", "new_nom_voie")
    existing = reg.voie.groupBy("code_insee", "nom_voie").agg(F.min("id_voie").alias("_target"))
    targets = applied.join(
        existing,
        (applied["code_insee"] == existing["code_insee"]) & (applied["new_nom_voie"] == existing["nom_voie"]),
        "left",
    ).select(
        applied["id"],
        applied["code_insee"],
        "new_nom_voie",
        F.coalesce("_target", _new_street_key(applied["code_insee"], F.col("new_nom_voie"))).alias("_target"),
        F.col("_target").isNull().alias("_create"),
    )
    # A street created under this name earlier may have been renamed since; its key is taken.
    taken = reg.voie.select(F.col("id_voie").alias("_taken"), F.coalesce("nom_voie", F.lit("")).alias("_taken_by"))
    other = _new_street_key(F.col("code_insee"), F.concat("new_nom_voie", F.lit("|"), "_taken_by"))
    targets = targets.join(taken, F.col("_target") == F.col("_taken"), "left").select(
        "id", "code_insee", "new_nom_voie", F.when(F.col("_create") & F.col("_taken").isNotNull(), other).otherwise(F.col("_target")).alias("_target"), "_create"
    )
    targets = written(targets, "rename-targets")
    created = targets.where("_create").select(
        F.col("_target").alias("id_voie"),
        "code_insee",
        F.lit(None).cast("string").alias("id_fantoir"),
        F.col("new_nom_voie").alias("nom_voie"),
        fold_text("new_nom_voie").alias("nom_afnor"),
        street_type("new_nom_voie").alias("type_voie"),
        F.lit(None).cast("string").alias("source_nom_voie"),
        F.substring_index("_target", "_", 1).alias("_c"),
    ).dropDuplicates(["id_voie"])
    created = created.select(*REGISTRY_COLUMNS["voie"][:-1], department_code("_c").alias("code_departement"))
    moves = targets.select("id", "_target")
    others, possible = split_by_keys(reg.adresse, moves, "id")
    a = possible.join(moves, "id", "left")
    adresse = a.select(
        *[
            F.coalesce("_target", "id_voie").alias("id_voie") if c == "id_voie"
            else F.when(F.col("_target").isNotNull(), stamp).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in ADDRESS_COLUMNS
        ]
    )
    voie = reg.voie.select(*REGISTRY_COLUMNS["voie"]).unionByName(created)
    moved = targets.select(department_code("code_insee").alias("code_departement"))
    renamed = reg.replace(voie=voie).merged("adresse", others.select(*ADDRESS_COLUMNS), adresse)
    return renamed.touching(moved, "adresse").touching(created, "voie"), report


def rename_street(
    reg: Registry, renames: DataFrame, at: dt.datetime | str = DEFAULT_CHANGE_TIME
) -> tuple[Registry, DataFrame]:
    """Rename whole streets: one winning request per street, every address stamped."""
    stamp = ts_literal(at)
    req = _rename_requests(reg, renames)
    passing = req.where(F.col("check").isNull() & F.col("id_voie").isNotNull())
    per_street = passing.groupBy("id_voie").agg(F.max(F.struct("requested_at", "request_id")).alias("_s"))
    counts = split_by_keys(reg.adresse, passing, "id_voie")[1].where(F.col("id_voie").isNotNull()).groupBy("id_voie").agg(F.count(F.lit(1)).alias("_n"))
    names = reg.voie.select("id_voie", F.col("nom_voie").alias("_street_name"))
    j = req.join(per_street, "id_voie", "left").join(names, "id_voie", "left").join(counts, "id_voie", "left")
    outcome = F.coalesce(
        F.col("check"),
        F.when(F.col("id_voie").isNull(), F.lit("unchanged"))
        .when(F.col("request_id") != F.col("_s.request_id"), F.lit("superseded"))
        .when(F.col("_street_name").eqNullSafe(F.col("new_nom_voie")), F.lit("unchanged"))
        .otherwise(F.lit("applied")),
    )
    j = written(j.withColumn("outcome", outcome), "street-renames")
    report = j.select(
        "request_id",
        "id",
        "id_voie",
        "outcome",
        F.when(F.col("outcome") == "applied", F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("addresses_touched"),
    )
    applied = j.where(F.col("outcome") == "applied").select("id_voie", F.col("new_nom_voie").alias("_new"))
    v = reg.voie.join(applied, "id_voie", "left")
    voie = v.select(
        *[
            F.coalesce("_new", "nom_voie").alias("nom_voie") if c == "nom_voie"
            else F.when(F.col("_new").isNotNull(), fold_text("_new")).otherwise(F.col("nom_afnor")).alias("nom_afnor") if c == "nom_afnor"
            else F.when(F.col("_new").isNotNull(), street_type("_new")).otherwise(F.col("type_voie")).alias("type_voie") if c == "type_voie"
            else F.col(c)
            for c in REGISTRY_COLUMNS["voie"]
        ]
    )
    touched = applied.select("id_voie", F.lit(True).alias("_touch"))
    others, possible = split_by_keys(reg.adresse, touched, "id_voie")
    a = possible.join(touched, "id_voie", "left")
    adresse = a.select(
        *[
            F.when(F.col("_touch").isNotNull(), stamp).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in ADDRESS_COLUMNS
        ]
    )
    departments = applied.select(department_code(F.substring_index("id_voie", "_", 1)).alias("code_departement"))
    renamed = reg.replace(voie=voie).merged("adresse", others.select(*ADDRESS_COLUMNS), adresse)
    return renamed.touching(departments, "voie", "adresse"), report


def delete_incomplete(reg: Registry, fields: list[str] | None = None) -> tuple[Registry, DataFrame]:
    """Remove addresses missing a critical field (as the flat registry sees them) and their links.

    Addresses are judged where their street's and commune's names meet them, so they need
    not meet the list of removed ids as well.
    """
    fields = fields or ESSENTIAL_FIELDS
    flat = denormalize(reg, list(dict.fromkeys([*ADDRESS_COLUMNS, *fields])))
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))
    removed = written(flat.select("id", "code_insee", missing.alias("missing")).where(F.size("missing") > 0), "removed")
    gone = removed.select("id")
    new_reg = reg.replace(
        adresse=flat.where(F.size(missing) == 0).select(*ADDRESS_COLUMNS),
        adresse_parcelle=reg.adresse_parcelle.join(gone, "id", "left_anti"),
    ).touching(removed.select(department_code("code_insee").alias("code_departement")), "adresse", "adresse_parcelle")
    return new_reg, removed


def address_history(reg: Registry, validated: DataFrame) -> DataFrame:
    """Every accepted change as a version of its address, with the columns it changed.

    Changes apply in order of (change_ts, change_seq), each to the state that the one before
    left, the first one to the registry's row. Versions are numbered by a
    range-partitioned sort and meet the one before in a join on (id, version), so an address
    with very many changes is spread over many tasks.
    """
    state = F.struct(*ADDRESS_COMPARED_COLUMNS)
    accepted = validated.where("accepted").select("id", "change_seq", "change_ts", state.alias("state"))
    order = [F.col("change_ts").asc(), F.col("change_seq").asc()]
    versions = written(rank_within_groups(accepted, ["id"], order, "version"), "versions")
    start = _flat_compare_view(_possibly_with(reg, versions)).select("id", F.lit(1).cast("long").alias("version"), state.alias("before"))
    before = versions.select("id", (F.col("version") + 1).alias("version"), F.col("state").alias("before")).unionByName(start)
    rows = versions.join(before, ["id", "version"], "left")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"state.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in ADDRESS_COMPARED_COLUMNS)))
    new = F.col("before").isNull()
    rows = rows.withColumn("changed_columns", F.when(new, F.array().cast("array<string>")).otherwise(changed))
    action = F.when(new, "inserted").when(F.size("changed_columns") > 0, "updated").otherwise("unchanged")
    return rows.select("id", F.col("version").cast("int").alias("version"), "change_seq", "change_ts", action.alias("action"), "changed_columns")


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change to the same id, and by how much."""
    rows = distinct_changes(changes).where(F.col("id").isNotNull()).select("change_seq", "id", "change_ts")
    with_prev = running_max_before(rows, ["id"], [F.col("change_seq").asc()], "change_ts", "newest_earlier_ts")
    late = with_prev.where(F.col("newest_earlier_ts") > F.col("change_ts"))
    return late.select(
        "change_seq",
        "id",
        "change_ts",
        "newest_earlier_ts",
        ((F.unix_micros("newest_earlier_ts") - F.unix_micros("change_ts")) / F.lit(1e6)).alias("lateness_seconds"),
    )


def reload_registry(
    reg: Registry, staged_new: DataFrame, at: dt.datetime | str = DEFAULT_CHANGE_TIME
) -> tuple[Registry, DataFrame]:
    """(registry, rejected rows) after reloading the departments present in ``staged_new``.

    All six tables of those departments are built from the new rows alone; those of other
    departments stay. An address elsewhere gives way, with its parcel links, when the new
    rows carry its id (it was filed under the wrong department). An id that existed keeps
    created_at, and keeps updated_at unless one of its columns changed. The reloaded
    departments form a list bounded by the country's departments, so it is broadcast.
    """
    stamp = ts_literal(at)
    rows = staged_new.where(F.col("code_departement").isNotNull())
    departments = F.broadcast(written(rows.select("code_departement").distinct(), "departments"))
    built, _ = normalize(rows, at)
    ids = built.adresse.select("id")
    compared = [c for c in ADDRESS_COLUMNS if c not in ("id", "created_at", "updated_at")]
    apart = {table: split_by_keys(reg.tables()[table], ids, "id") for table in ("adresse", "adresse_parcelle")}
    j = built.adresse.alias("n").join(apart["adresse"][1].alias("o"), F.col("n.id") == F.col("o.id"), "left")
    dates = {
        "created_at": F.when(F.col("o.id").isNull(), stamp).otherwise(F.col("o.created_at")),
        "updated_at": F.when(F.col("o.id").isNotNull() & _same(compared, "n", "o"), F.col("o.updated_at")).otherwise(stamp),
    }
    fresh = j.select(*(dates.get(c, F.col(f"n.{c}")).alias(c) for c in ADDRESS_COLUMNS))
    new = built.tables() | {"adresse": fresh}

    def elsewhere(rows: DataFrame, table: str) -> DataFrame:
        return rows.join(departments, "code_departement", "left_anti").select(*REGISTRY_COLUMNS[table])

    reloaded = reg
    for table, rows in new.items():
        rows = rows.select(*REGISTRY_COLUMNS[table])
        if table in apart:
            others, possible = (elsewhere(some, table) for some in apart[table])
            reloaded = reloaded.merged(table, others, possible.join(ids, "id", "left_anti").unionByName(rows))
        else:
            reloaded = reloaded.replace(**{table: elsewhere(reg.tables()[table], table).unionByName(rows)})
    moved = elsewhere(apart["adresse"][1], "adresse").join(ids, "id", "left_semi")
    return reloaded.touching(departments, *new).touching(moved, "adresse", "adresse_parcelle"), rejected_rows(staged_new)


def compare_registries(before: Registry, after: Registry, reloaded: DataFrame) -> DataFrame:
    """Rows per table and department before and after a reload, and those that stayed as they were.

    Dates do not count as a difference. ``reloaded`` has the code_departement of the
    departments that were delivered.
    """
    parts = []
    for table, old in before.tables().items():
        columns = [c for c in REGISTRY_COLUMNS[table] if c not in ("created_at", "updated_at")]
        sides = [df.select(*columns, F.lit(b).alias("b"), F.lit(a).alias("a")) for df, b, a in ((old, 1, 0), (after.tables()[table], 0, 1))]
        rows = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
        counts = rows.groupBy("code_departement").agg(
            F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"), F.sum(F.least("b", "a")).alias("rows_kept")
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), "*"))
    delivered = F.broadcast(reloaded.select("code_departement", F.lit(True).alias("_reloaded")))
    return reduce(DataFrame.unionByName, parts).join(delivered, "code_departement", "left").select(
        "table_name", "code_departement", F.coalesce("_reloaded", F.lit(False)).alias("reloaded"), "rows_before", "rows_after", "rows_kept"
    )
