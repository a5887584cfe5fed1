"""Jobs without a SQL restatement, checked against laws and brute-force versions."""

import os

import pytest
from pyspark.sql import functions as F

from adresko import jobs
from adresko.operators import changes, model
from adresko.operators.staging import stage_addresses
from adresko.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_registry_is_sound_and_counts_match(spark, d):
    counts = {r["table_name"]: r["row_count"] for r in jobs.build_registry(spark, d).collect()}
    assert counts["adresse"] == jobs.build_addresses(spark, d).count()
    assert counts["voie"] == jobs.build_streets(spark, d).count()
    assert counts["adresse_parcelle"] == jobs.build_parcel_links(spark, d).count()
    assert jobs.integrity_violations(spark, d).count() == 0


def test_rank_and_deduplicate(spark, d):
    ranked = jobs.rank_duplicates(spark, d)
    staged = jobs.stage_addresses(spark, d)
    assert ranked.count() == staged.count()
    firsts = ranked.where(F.col("rank_in_group") == 1).count()
    assert jobs.deduplicate_addresses(spark, d).count() == firsts
    bad = ranked.where((F.col("rank_in_group") < 1) | (F.col("rank_in_group") > F.col("group_size"))).count()
    assert bad == 0


def test_commune_addresses_positions(spark, d):
    out = jobs.commune_addresses(spark, d).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, len(out) + 1))
    keys = [((r["numero"] is None, r["numero"] or 0), (r["rep"] is not None, r["rep"] or ""), (r["nom_voie"] is None, r["nom_voie"] or ""), r["id"]) for r in out]
    assert keys == sorted(keys)


def test_approximate_profiles_are_close(spark, d):
    exact = {r["column_name"]: r for r in jobs.profile_columns(spark, d).collect()}
    for r in jobs.profile_columns_approx(spark, d).collect():
        e = exact[r["column_name"]]
        assert (r["non_null"], r["min_value"], r["max_value"], r["min_length"], r["max_length"]) == (
            e["non_null"], e["min_value"], e["max_value"], e["min_length"], e["max_length"]
        )
        n = e["distinct_count"]
        assert abs(r["approx_distinct"] - n) <= (5 if n < 100 else 0.05 * n)


def test_validation_and_upsert_laws(spark, d):
    validated = jobs.validate_address_changes(spark, d)
    distinct = read_table(spark, d, "address_changes").select("change_seq").distinct().count()
    assert validated.count() == distinct
    outcomes = jobs.upsert_address_changes(spark, d)
    assert outcomes.count() == distinct
    rejected = outcomes.where(F.col("outcome") == "rejected").count()
    assert rejected == validated.where(~F.col("accepted")).count()


def test_upsert_replay_changes_nothing(spark, d):
    reg, _ = model.normalize(stage_addresses(read_table(spark, d, "address_rows")))
    ch = changes.distinct_changes(read_table(spark, d, "address_changes"))
    validated = changes.validate_changes(
        stage_addresses(ch), read_table(spark, d, "postal_ref"), read_table(spark, d, "department_boxes")
    ).cache()
    once, _ = changes.upsert_changes(reg, validated)
    _, again = changes.upsert_changes(once, validated)
    assert again.where(F.col("outcome").isin("inserted", "updated")).count() == 0
    assert model.integrity_violations(once).count() == 0


def test_stamp_matches_upsert(spark, d):
    stamps = jobs.stamp_changes(spark, d)
    outcomes = jobs.upsert_address_changes(spark, d)
    changed = set(r["id"] for r in stamps.where(F.col("change") != "unchanged").collect())
    applied = set(r["id"] for r in outcomes.where(F.col("outcome").isin("inserted", "updated")).collect())
    assert changed == applied


def test_delete_incomplete_laws(spark, d):
    removed = jobs.delete_incomplete_addresses(spark, d)
    flat = jobs.denormalize_registry(spark, d)
    incomplete = flat.where(F.col("numero").isNull() | F.col("nom_voie").isNull() | F.col("code_postal").isNull() | F.col("nom_commune").isNull())
    assert rows(removed, "id") == rows(incomplete, "id")


def test_cluster_keeps_rows(spark, d):
    cols = ["id", "id_voie", "code_insee", "code_postal", "numero", "lon", "lat", "code_departement"]
    assert rows(jobs.cluster_address_table(spark, d), *cols) == rows(jobs.build_addresses(spark, d), *cols)


def test_loading_laws(spark, d):
    audit = jobs.load_audit(spark, d)
    bad = audit.where(F.col("lines") != F.col("loaded") + F.col("malformed") + F.col("header_ok").cast("int")).count()
    assert bad == 0
    assert jobs.load_department_files(spark, d).count() == audit.agg(F.sum("loaded")).first()[0]


def test_renames_report_every_request(spark, d):
    n = read_table(spark, d, "street_renames").count()
    assert jobs.rename_address_street(spark, d).count() == n
    assert jobs.rename_street(spark, d).count() == n


def test_late_changes_brute_force(spark, d):
    ch = read_table(spark, d, "address_changes").dropDuplicates(["change_seq"]).where(F.col("id").isNotNull()).collect()
    by_id = {}
    for r in ch:
        by_id.setdefault(r["id"], []).append(r)
    want = set()
    for rs in by_id.values():
        for r in rs:
            earlier = [x["change_ts"] for x in rs if x["change_seq"] < r["change_seq"]]
            if earlier and max(earlier) > r["change_ts"]:
                want.add(r["change_seq"])
    assert set(r["change_seq"] for r in jobs.late_changes(spark, d).collect()) == want


def test_change_jobs_keep_the_registry_sound(spark, d):
    reg = jobs._registry(spark, d)
    validated = jobs._validated(spark, d).cache()
    renames = read_table(spark, d, "street_renames")
    for new_reg, _ in (
        changes.upsert_changes(reg, validated),
        changes.insert_addresses(reg, validated),
        changes.rename_address_street(reg, renames),
        changes.rename_street(reg, renames),
        changes.delete_incomplete(reg),
    ):
        assert model.integrity_violations(new_reg).count() == 0


def test_reload_keeps_ids_unique(spark, d):
    out = jobs.reload_departments(spark, d)
    assert out.count() == out.select("id").distinct().count()
