"""Looking for duplicates moves only rows that may have one."""

import pytest
from pyspark.sql import functions as F

from adresko.operators import quality
from adresko.operators.staging import stage_addresses
from adresko.plans import repeats
from adresko.schema import RAW_COLUMNS
from adresko.session import written

from helpers import multiset


@pytest.fixture(scope="module")
def staged(spark):
    """Made-up addresses: number 3 comes three times, number 5 twice, two rows lack their number."""
    rows = [(f"01001_0001_{k:05}", n) for k, n in enumerate([*range(1, 20), 3, 3, None, None])] + [("01001_0001_00004", 5)]
    fields = {"nom_voie": "Rue du Test", "code_postal": "01000", "code_insee": "01001", "nom_commune": "Essai", "source_file": "adresses-01.csv"}
    raw = [tuple({"id": i, "numero": n and str(n), **fields}.get(c) for c in RAW_COLUMNS) for i, n in rows]
    return written(stage_addresses(spark.createDataFrame(raw, ", ".join(f"{c} string" for c in RAW_COLUMNS))), "staged")


@pytest.mark.parametrize("work", [quality.rank_duplicates, quality.deduplicate_addresses])
def test_only_possible_duplicates_are_compared(staged, monkeypatch, work):
    compared = []
    monkeypatch.setattr(quality, "split_by_repeats", lambda *a: compared.append(repeats.split_by_repeats(*a)) or compared[-1])
    found = multiset(work(staged).collect())
    assert [df.count() for df in compared[0]] == [19, 5]
    monkeypatch.setattr(repeats, "MOST_SHARED_KEYS", 0)
    assert multiset(work(staged).collect()) == found
    assert [df.count() for df in compared[1]] == [2, 22]


def test_duplicates_of_any_kind_are_reported(spark, staged):
    ref = spark.createDataFrame([("01001", "01000")], "code_insee string, code_postal string")
    boxes = spark.createDataFrame([], "code_departement string, min_lon double, max_lon double, min_lat double, max_lat double")
    found = quality.address_anomalies(staged, ref, boxes).where("reason = 'duplicate'")
    number = staged.select("id", "numero").distinct().join(found, "id").select(F.coalesce("numero", F.lit(0)).alias("n"))
    assert sorted(r.n for r in number.collect()) == [0, 0, 3, 3, 3, 5]
