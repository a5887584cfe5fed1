"""What changes, histories and summaries leave where it is stored."""

import pytest

from adresko import jobs
from adresko.operators import changes, profiling
from adresko.sources import store
from adresko.streaming.changes_stream import published_addresses

from test_plans import plan_text


@pytest.fixture(scope="module")
def reg(spark, small_dir):
    return store.registry(spark, small_dir)


@pytest.fixture(scope="module")
def renames(spark, reg):
    one = reg.adresse.where("id_voie IS NOT NULL").orderBy("id").first()
    return spark.createDataFrame([(1, one.id, "Rue Toute Neuve", one.created_at)], "request_id long, id string, new_nom_voie string, requested_at timestamp")


@pytest.mark.parametrize("rename", [changes.rename_address_street, changes.rename_street])
def test_renames_leave_other_addresses_in_place(reg, renames, rename):
    edited, report = rename(reg, renames)
    assert [r.outcome for r in report.collect()] == ["applied"]
    assert edited.in_place == {"adresse"}
    assert edited.adresse.count() == reg.adresse.count()


def test_upsert_and_reload_leave_other_addresses_and_links_in_place(spark, small_dir, reg):
    staged = store.staged_rows(spark, small_dir).limit(50)
    validated = jobs._validated(spark, small_dir).limit(50)
    for edited, _ in (changes.upsert_changes(reg, validated), changes.reload_registry(reg, staged)):
        assert edited.in_place == {"adresse", "adresse_parcelle"}


def test_replayed_changes_collapse_without_moving_the_others(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c")], "change_seq long, id string")
    found = changes.distinct_changes(rows)
    assert sorted(r.id for r in found.collect()) == ["a", "b", "c"]
    assert "LeftAnti" in plan_text(found)


def test_history_reads_only_addresses_and_parcels(spark, small_dir, reg):
    history = changes.address_history(reg, jobs._validated(spark, small_dir))
    assert "libelle_acheminement" not in plan_text(history)
    assert {r.action for r in history.select("action").distinct().collect()} >= {"inserted", "updated"}


def test_duplicate_summary_groups_only_rows_that_may_repeat(spark):
    rows = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", None), (None, None)], "id string, name string")
    summary = profiling.duplicate_summary(rows)
    assert "LeftSemi" in plan_text(summary)
    assert sorted(map(tuple, summary.collect())) == [("all_columns", 5, 4, 1, 1, 2), ("id", 5, 3, 2, 1, 3)]
