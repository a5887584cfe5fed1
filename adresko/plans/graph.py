"""Connected components of a graph held as a table of edges.

Two steps alternate. The first links every larger neighbour of a node to the smallest
node it can see; the second does the same for its smaller neighbours. Each pair of steps
about halves the depth of the graph, so a chain settles in a number of rounds that grows
with the logarithm of its length, and every component ends as a star around its smallest
node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). A node's
smallest neighbour is a grouped ``min`` with partial merging, so a node with very many
neighbours needs no large task. Each round is stored in the shared checkpoint folder,
which keeps plans small and lets a job survive a lost executor.

A node whose only neighbour is smaller than itself belongs where that neighbour does. Such
nodes take no part in the steps and are added at the end. In most graphs nearly all
components are small stars, so the steps see only the few nodes that join several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresko.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, any order).

    ``component`` is the smallest node reachable, the node itself included. Edges with a
    null end are ignored; an edge from a node to itself makes it a component of its own.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    pairs = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "edges",
    )
    ends = pairs.select(F.explode(F.array(F.struct(F.col("u").alias("n"), F.lit(1).alias("up")), F.struct(F.col("v").alias("n"), F.lit(0).alias("up")))).alias("e")).select("e.*")
    joining = ends.groupBy("n").agg(F.count(F.lit(1)).alias("links"), F.sum("up").alias("up")).where("up > 0 AND links > 1").select("n", F.lit(True).alias("joins"))
    marked = written(pairs.join(joining, F.col("u") == F.col("n"), "left").select("u", "v", F.col("joins").isNotNull().alias("joins")), "edges")
    leaves = marked.where("NOT joins").select(F.col("u").alias("leaf"), F.col("v").alias("at"))
    roots = _stars(marked.where("joins").select("u", "v")).select(F.col("u").alias("inner"), F.col("v").alias("root"))
    hung = leaves.join(roots, F.col("at") == F.col("inner"), "left").select(F.col("leaf").alias("node"), F.coalesce("root", "at").alias("root"))
    found = hung.unionByName(roots.withColumnRenamed("inner", "node"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def _stars(pairs: DataFrame) -> DataFrame:
    """The components of the edges u > v as stars: every node u but the smallest, with the smallest as v."""
    before = _fingerprint(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        root = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.where("v > u").join(root, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = (
            outward.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u <> v")
            .distinct()
        )
        pairs = written(inward, "edges")
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    return pairs


def _fingerprint(pairs: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes: equal only for the same set of edges."""
    h = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(h)).first())


def parcel_groups(links: DataFrame) -> DataFrame:
    """Per address with parcels: group_id (smallest id of its group), group_size, parcels.

    Addresses linked through chains of shared parcels form one land unit. Every parcel
    links its addresses to the smallest of them, so a parcel with many addresses gives
    one edge for each, not one for each pair.
    """
    links = links.select("id", "id_parcelle").where(F.col("id").isNotNull() & F.col("id_parcelle").isNotNull()).distinct()
    hubs = links.groupBy("id_parcelle").agg(F.min("id").alias("a"))
    found = written(connected_components(links.join(hubs, "id_parcelle").select("a", F.col("id").alias("b"))), "land-units")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    parcels = (
        hubs.join(found, hubs["a"] == found["node"]).groupBy("component").agg(F.count(F.lit(1)).alias("parcels"))
    )
    return found.join(sizes, "component").join(parcels, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size", "parcels"
    )
