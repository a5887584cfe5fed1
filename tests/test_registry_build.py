"""Building the register moves only the rows that have to meet."""

import pytest
from pyspark.sql import functions as F

from adresko.operators import changes, model
from adresko.operators.staging import stage_addresses
from adresko.schema import FLAT_SHARED_COLUMNS, RAW_COLUMNS
from adresko.session import written


@pytest.fixture(scope="module")
def staged(spark):
    """Made-up addresses: most ids have one row; id 7 has three and id 8 two equal ones."""
    ids = [*range(20), 7, 7, 8]
    rows = [{"id": f"01001_0001_{i:05}", "numero": str(i), "code_insee": "01001", "nom_voie": f"Rue {k}", "certification_commune": str(int(k == 21))} for k, i in enumerate(ids)]
    rows[-1]["nom_voie"] = rows[8]["nom_voie"]
    rows += [{"code_insee": "01001", "nom_voie": "Rue sans id"}]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return written(stage_addresses(spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], schema).coalesce(1)), "staged")


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rows_with_their_own_id_are_not_moved(staged, monkeypatch):
    found = model.winning_rows(staged)
    assert _shuffles(found) == 0
    rows = sorted(found.select("id", "nom_voie").collect())
    assert [r.id for r in rows] == [f"01001_0001_{i:05}" for i in range(20)]
    assert rows[7].nom_voie == "Rue 21" and rows[8].nom_voie == "Rue 8"
    monkeypatch.setattr(model, "MOST_SHARED_IDS", 0)
    assert sorted(model.winning_rows(staged).select("id", "nom_voie").collect()) == rows


def test_roundtrip_compares_both_sides_in_one_grouping(staged):
    flat = staged.dropDuplicates(["id"]).where("id IS NOT NULL AND numero <> 3").unionByName(staged.where("numero = 4").withColumn("nom_voie", F.lit("Rue neuve")))
    diff = model.roundtrip_diff(staged, flat)
    assert _shuffles(diff) - _shuffles(flat) == 1
    expected = staged.select(*FLAT_SHARED_COLUMNS).exceptAll(flat.select(*FLAT_SHARED_COLUMNS))
    assert sorted(map(repr, diff.where("side = 'lost'").drop("side").collect())) == sorted(map(repr, expected.collect()))
    assert [r.nom_voie for r in diff.where("side = 'added'").collect()] == ["Rue neuve"]


def test_deleting_judges_addresses_without_a_list_of_ids(staged):
    nameless = staged.withColumn("nom_voie", F.when(F.col("numero") != 3, F.col("nom_voie"))).withColumn("id_voie", F.col("id"))
    reg = model.normalize(nameless)[0]
    reg = reg.replace(**{name: written(table, name) for name, table in reg.tables().items()})
    after, removed = changes.delete_incomplete(reg, ["numero", "nom_voie"])
    assert "LeftAnti" not in after.adresse._jdf.queryExecution().analyzed().toString()
    full = model.denormalize(reg).where("numero IS NOT NULL AND nom_voie IS NOT NULL")
    assert sorted(r.id for r in after.adresse.collect()) == sorted(r.id for r in full.collect())
    assert removed.count() > 0 and removed.count() + after.adresse.count() == reg.adresse.count()
