"""Distributed ranks, running maxima and connected components against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from adresko.plans import graph
from adresko.plans.graph import parcel_groups
from adresko.plans.ordering import rank_within_groups, running_max_before


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # A hot group (g = 'hot') holds about a third of the rows; some values repeat and some are NULL.
    return [
        ("hot" if rnd.random() < 0.33 else rnd.choice(["a", "b", None]), rnd.randint(0, 20), rnd.choice([None, "x", "y"]))
        for _ in range(n)
    ]


def test_rank_within_groups_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, w string").repartition(5)
    order = [F.col("v").asc(), F.col("w").asc_nulls_first()]
    got = rank_within_groups(df, ["g"], order, "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    key = ["g", "v", "w", "r"]
    assert sorted(map(tuple, got.select(*key).collect()), key=repr) == sorted(map(tuple, want.select(*key).collect()), key=repr)


def test_running_max_before_matches_window(spark):
    rows = [(g, i, v) for i, (g, v, _) in enumerate(_rows())]
    df = spark.createDataFrame(rows, "g string, seq int, v int").repartition(4)
    got = running_max_before(df, ["g"], [F.col("seq").asc()], "v", "m")
    w = Window.partitionBy("g").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(map(tuple, got.select("g", "seq", "m").collect()), key=repr) == sorted(
        map(tuple, want.select("g", "seq", "m").collect()), key=repr
    )


def test_parcel_groups_match_union_find(spark):
    rnd = random.Random(3)
    links = [(f"a{rnd.randint(0, 60):02d}", f"p{rnd.randint(0, 45):02d}") for _ in range(80)]
    links += [("a90", "p90"), ("a91", "p90"), ("a91", "p91"), ("a92", "p91")]  # a chain of three
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, p in links:
        ra, rp = find(a), find(p)
        if ra != rp:
            parent[ra] = rp
    groups = {}
    for a, _ in links:
        groups.setdefault(find(a), set()).add(a)
    parcels = {}
    for a, p in links:
        parcels.setdefault(find(a), set()).add(p)
    want = {a: (min(groups[find(a)]), len(groups[find(a)]), len(parcels[find(a)])) for a, _ in links}
    df = spark.createDataFrame(links, "id string, id_parcelle string")
    got = {r["id"]: (r["group_id"], r["group_size"], r["parcels"]) for r in parcel_groups(df).collect()}
    assert got == want
    assert got["a92"][0] == "a90"


def test_positions_over_many_partitions_with_other_columns(spark):
    settings = {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = spark.range(60_000).select(F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("other"))
        got = rank_within_groups(df, [], [F.col("v").asc()], "position").orderBy("position").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r.position for r in got] == list(range(1, 60_001))
    assert all(a.v <= b.v for a, b in zip(got, got[1:]))


def test_a_long_chain_of_parcels_is_one_group(spark):
    rows = [(f"a{i + k:04d}", f"p{i}") for i in range(1000) for k in (0, 1)]
    got = parcel_groups(spark.createDataFrame(rows, "id string, id_parcelle string")).collect()
    assert {(r.group_id, r.group_size, r.parcels) for r in got} == {("a0000", 1001, 1000)}
    assert len(got) == 1001


def test_only_nodes_that_join_groups_take_part_in_the_steps(spark, monkeypatch):
    seen = []
    stars = graph._stars
    monkeypatch.setattr(graph, "_stars", lambda pairs: seen.append(pairs.count()) or stars(pairs))
    # 200 stars of four nodes; the first two are joined by one node, and one node stands alone.
    edges = [(f"s{s:03}-0", f"s{s:03}-{n}") for s in range(200) for n in (1, 2, 3)] + [("s000-3", "s001-0"), ("z", "z")]
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(edges, "a string, b string")).collect()))
    assert seen == [2]
    assert got == {"z": "z"} | {f"s{s:03}-{n}": f"s{0 if s == 1 else s:03}-0" for s in range(200) for n in range(4)}
