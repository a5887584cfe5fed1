"""Repairs against the rules applied row by row, and the repaired register."""

import math
import re

import pytest

from adresko.functions.geo import from_lambert93, to_lambert93
from adresko.operators.model import denormalize, integrity_violations
from adresko.operators.repairs import find_repairs, repair_addresses
from adresko.sources import store
from adresko.sources.tables import read_table

from helpers import multiset


def test_projection_and_its_inverse_agree(spark):
    points = [(lon / 2, 41 + lat / 3) for lon in range(-10, 20) for lat in range(0, 31)]
    rows = spark.createDataFrame(points, "lon double, lat double").withColumn("p", to_lambert93("lon", "lat"))
    for r in rows.select("lon", "lat", from_lambert93("p.px", "p.py").alias("back")).collect():
        assert (r.back.lon, r.back.lat) == (pytest.approx(r.lon, abs=1e-10), pytest.approx(r.lat, abs=1e-10))


def unprojected(x, y):
    """The GPS point of Lambert-93 metres, its latitude found by halving."""
    n, c, e = 0.725607765053267, 11754255.426096, 0.0818191910428158
    east, south = x - 700000, 12655612.049876 - y
    wanted, low, high = -math.log(math.hypot(east, south) / c) / n, 0.0, 1.5
    for _ in range(80):
        middle = (low + high) / 2
        s = math.sin(middle)
        low, high = (middle, high) if math.atanh(s) - e * math.atanh(e * s) < wanted else (low, middle)
    return math.degrees(math.atan2(east, south)) / n + 3, math.degrees(low)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repairs_follow_the_rules_and_settle_everything_they_can(spark, data_root, name):
    d = f"{data_root}/{name}"
    reg, ref, boxes = store.registry(spark, d), read_table(spark, d, "postal_ref"), read_table(spark, d, "department_boxes")
    codes, box = {}, {r.code_departement: r for r in boxes.collect()}
    for r in ref.collect():
        codes.setdefault(r.code_insee, set()).add(r.code_postal)
    expected = []
    for r in denormalize(reg).collect():
        made, number, code, point, b = [], r.numero, r.code_postal, (r.lon, r.lat), box.get(r.code_departement)
        parsed = re.fullmatch(r"[0-9A-Z]{5}_(?:[0-9A-Za-z]{4}|[0-9A-Za-z]{6})_([0-9]{5})(?:_[A-Za-z]+)?", r.id)
        if number is None and parsed:
            made, number = ["numero"], int(parsed[1])
        official = codes.get(r.code_insee, set())
        if code not in official and (f"0{code}" in official or len(official) == 1):
            code = f"0{code}" if f"0{code}" in official else next(iter(official))
            made.append("code_postal")

        def inside(p, b=b):
            return None not in p and b.min_lon <= p[0] <= b.max_lon and b.min_lat <= p[1] <= b.max_lat

        if b and not inside(point):
            other = [point[::-1]]
            if None not in (r.x, r.y) and not r.code_departement.startswith("97"):
                other.append(unprojected(r.x, r.y))
            if good := [p for p in other if inside(p)]:
                point = good[0]
                made.append("position")
        if made:
            expected.append((r.id, made, number, code, *point))
    fixed, report = repair_addresses(reg, ref, boxes)
    assert multiset(report.collect()) == multiset(expected)
    assert {c for e in expected for c in e[1]} == {"numero", "code_postal", "position"}
    assert find_repairs(denormalize(fixed), ref, boxes).count() == 0
    assert integrity_violations(fixed).count() == 0
