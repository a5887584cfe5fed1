"""Nearest addresses and nearest names against comparing everything with everything."""

import math
import random

import pytest
from pyspark.sql import functions as F

from adresko import jobs
from adresko.functions.text import fold_text, full_street_name
from adresko.operators.geocoding import _within, nearest_addresses, nearest_names
from adresko.operators.model import denormalize
from adresko.operators.staging import stage_addresses
from adresko.sources import store
from adresko.sources.tables import read_table

from helpers import multiset


def metres(a, b):
    (x1, y1), (x2, y2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(1, h)))


def test_nearest_address_anywhere_on_the_globe(spark):
    # Made-up places: a crowded spot, the date line, a pole, and invalid coordinates.
    rng = random.Random(4)
    spots = [(2.35, 48.85, 0.002), (2.35, 48.85, 0.02), (180.0, 10.0, 0.01), (-180.0, 10.0, 0.01), (30.0, 89.999, 40.0), (0.0, -90.0, 0.0)]

    def places(n):
        found = []
        for _ in range(n):
            x, y, spread = rng.choice(spots)
            lon, lat = x + rng.uniform(-spread, spread), y + rng.uniform(-1, 1) * min(spread, 0.004)
            found.append(((lon + 180) % 360 - 180, max(-90.0, min(90.0, lat))))
        return found

    homes = [(f"h{i:04d}", *p) for i, p in enumerate(places(400))]
    homes += [("a-copy", *homes[7][1:]), ("nan", float("nan"), 1.0), ("none", None, 1.0), ("z", 200.0, 1.0)]
    points = [(i, *p) for i, p in enumerate([*places(300), homes[7][1:], homes[7][1:], (100.0, 0.0)])] + [(999, None, 1.0)]
    found = nearest_addresses(spark.createDataFrame(points, "k long, lon double, lat double"), spark.createDataFrame(homes, "id string, lon double, lat double"))
    got = {r.k: (r.id, r.distance_m) for r in found.collect()}
    valid = [h for h in homes if h[1] is not None and -180 <= h[1] <= 180]
    for k, *p in points:
        near = sorted((metres(p, h[1:]), h[0]) for h in valid) if p[0] is not None else []
        if near and near[0][0] <= 1000:
            assert got[k] == (min(i for d, i in near if d <= near[0][0] + 0.01), pytest.approx(near[0][0], abs=1e-6))
        else:
            assert got[k] == (None, None)
    assert got[300] == ("a-copy", 0)


def test_nearest_names_match_all_pairs(spark):
    rng = random.Random(2)
    names = sorted({"".join(rng.choices("AB ", k=rng.randint(1, 9))).strip() or "A" for _ in range(150)})
    known, wanted = ([(rng.choice("xy"), n) for n in rng.sample(names, 70)] for _ in range(2))
    frames = [spark.createDataFrame(sorted(set(rows)), "area string, street string") for rows in (wanted, known)]
    pairs = frames[0].alias("w").join(frames[1].alias("k"), "area").select("area", "w.street", F.col("k.street").alias("found"), F.levenshtein("w.street", "k.street").alias("edits")).collect()
    for most in (1, 2):
        least = {}
        for r in pairs:
            least[r.area, r.street] = min(r.edits, least.get((r.area, r.street), most))
        expected = [tuple(r) for r in pairs if r.edits == least[r.area, r.street]]
        assert multiset(nearest_names(*frames, ["area"], most).collect()) == multiset(expected)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_geocoding_matches_every_candidate(spark, data_root, name):
    d = f"{data_root}/{name}"

    def folded(rows, *columns):
        texts = {"street": full_street_name(fold_text("nom_voie")), "town": fold_text("nom_commune"), "rep": fold_text("rep")}
        return [r.asDict() for r in rows.select(*columns, "numero", "code_postal", *(F.nullif(c, F.lit("")).alias(n) for n, c in texts.items())).collect()]

    homes = {}
    for h in folded(denormalize(store.registry(spark, d)), "id", "id_voie", "code_insee", "lon", "lat"):
        homes.setdefault((h["code_postal"], h["town"]), []).append(h)
    requests = folded(stage_addresses(read_table(spark, d, "address_changes").dropDuplicates(["change_seq"])), "change_seq")
    names = {(q["street"], h["street"]) for q in requests for h in homes.get((q["code_postal"], q["town"]), []) if q["street"] and h["street"]}
    edits = {(r.a, r.b): r.e for r in spark.createDataFrame(sorted(names), "a string, b string").select("a", "b", F.levenshtein("a", "b").alias("e")).collect()}
    expected = []
    for q in requests:
        near = homes.get((q["code_postal"], q["town"]), []) if q["code_postal"] and q["town"] else []
        rated = [(edits[q["street"], h["street"]], h) for h in near if q["street"] and h["street"]]
        least = min((e for e, _ in rated if e <= 2), default=None)
        nearest = [h for e, h in rated if e == least]
        door = [h for h in nearest if q["numero"] is not None and (h["numero"], h["rep"]) == (q["numero"], q["rep"])]
        level = "address" if door else "street" if nearest else "commune" if near else "none"
        h = min(door or nearest or near, key=lambda h: h["id"], default={})
        answer = [h.get(c) if level == "address" else None for c in ("id", "lon", "lat")]
        expected.append((q["change_seq"], level, least, answer[0], h.get("id_voie") if level != "commune" else None, h.get("code_insee"), *answer[1:]))
    assert len({e[1] for e in expected}) > 2
    assert multiset(jobs.geocode_addresses(spark, d).collect()) == multiset(expected)


def test_compared_pairs_stay_where_their_cell_is(spark):
    rows = spark.range(40).selectExpr("string(id) AS id", "id / 1e6 AS lon", "id / 1e6 AS lat")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _within(rows, rows, 100.0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Points and addresses move to their cells; the nearest of each cell are found there.
    assert plan.count("Exchange hashpartitioning(cell") == 2
    assert "windowspecdefinition(cell" in plan
