"""Scalar rules on hand-written values, including odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from adresko.functions import (
    department_code,
    digits_to_int,
    flag_to_bool,
    fold_text,
    parcel_ids,
    parse_address_id,
    plain_number_to_double,
    street_type,
    to_lambert93,
    trim_ws,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Rue de l'Église", "RUE DE L EGLISE"),
        ("Rue de l’Eglise", "RUE DE L EGLISE"),
        ("Allée du Cœur", "ALLEE DU COEUR"),
        ("Rue de l'Église", "RUE DE L EGLISE"),
        ("  --Æther--  ", "AETHER"),
        ("", ""),
    ],
)
def test_fold_text(spark, text, expected):
    assert one(spark, fold_text, text) == expected


@pytest.mark.parametrize(
    "name,expected",
    [
        ("Rue de la Paix", "RUE"),
        ("Ruelle des Chats", "RUELLE"),
        ("R du Port", "RUE"),
        ("Grande Rue", "GRANDE RUE"),
        ("Gde Rue", "GRANDE RUE"),
        ("Bd du Port", "BOULEVARD"),
        ("Rond-Point de l'Europe", "ROND POINT"),
        ("Les Granges", "AUTRE"),
        ("---", "AUTRE"),
        (None, None),
    ],
)
def test_street_type(spark, name, expected):
    assert one(spark, street_type, name) == expected


@pytest.mark.parametrize("raw,expected", [(" 7 ", None), ("7", 7), ("12.5", None), ("1e2", None), ("", None), ("99999999999", None)])
def test_digits_to_int(spark, raw, expected):
    assert one(spark, digits_to_int, raw) == expected


@pytest.mark.parametrize("raw,expected", [("5.42", 5.42), ("-0.5", -0.5), ("NaN", None), ("Infinity", None), ("5,42", None), ("1e2", None)])
def test_plain_number(spark, raw, expected):
    assert one(spark, plain_number_to_double, raw) == expected


def test_flags_parcels_departments(spark):
    assert one(spark, flag_to_bool, "1") is True
    assert one(spark, flag_to_bool, "0") is False
    assert one(spark, flag_to_bool, "2") is None
    assert one(spark, parcel_ids, " b | a |a||") == ["a", "b"]
    assert one(spark, parcel_ids, None) == []
    assert one(spark, department_code, "97105") == "971"
    assert one(spark, department_code, "2A004") == "2A"
    assert one(spark, department_code, "01002") == "01"
    assert one(spark, trim_ws, "  x \t") == "x"


def test_parse_address_id(spark):
    p = one(spark, parse_address_id, "01002_0050_00038_bis")
    assert (p["parsed"], p["commune"], p["street_code"], p["number"], p["suffix"]) == (True, "01002", "0050", 38, "bis")
    q = one(spark, parse_address_id, "01002_005_00038")
    assert q["parsed"] is False and q["commune"] is None


def test_lambert93_matches_published_points(spark):
    # Points with both GPS and Lambert-93 coordinates, as published for one commune.
    points = [(5.427759, 46.00463, 887846.02, 6547875.98), (5.425179, 46.005447, 887643.67, 6547960.53)]
    df = spark.createDataFrame(points, "lon double, lat double, x double, y double")
    for r in df.select(to_lambert93("lon", "lat").alias("p"), "x", "y").collect():
        assert math.hypot(r["p"]["px"] - r["x"], r["p"]["py"] - r["y"]) < 0.05
