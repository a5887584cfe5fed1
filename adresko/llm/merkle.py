"""Merkle trees over record ranges, to find where two copies of a table differ.

Records are hashed and grouped by ordered ranges of their offset, an integer key. A node
covers ``FANOUT`` ranges of the level below and hashes their digests in order, up to one
root. Two copies with equal roots are equal. Otherwise only the children of nodes that
differ are compared, level by level, so an audit reads a few small ranges of the stored
trees however large the copies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresko.session import written

FANOUT = 64


def record_digests(records: DataFrame, offset: str) -> DataFrame:
    """(node, digest): one digest for each offset, over all columns by name.

    Nulls differ from empty strings. Rows that share an offset are counted and their hashes
    added up in four parts, which does not depend on their order and merges before the
    shuffle, so an offset with very many rows is no large task.
    """
    fields = [F.when(F.col(c).isNull(), "-").otherwise(F.concat(F.length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string"))) for c in sorted(records.columns)]
    hashed = records.select(F.col(offset).cast("long").alias("node"), F.sha2(F.concat_ws("|", *fields), 256).alias("h"))
    parts = [F.sum(F.conv(F.substring("h", 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")) for i in range(4)]
    return hashed.groupBy("node").agg(F.sha2(F.concat_ws("|", F.count(F.lit(1)), *parts), 256).alias("digest"))


def merkle_tree(records: DataFrame, offset: str) -> list[DataFrame]:
    """The stored levels of the tree as tables of (node, digest), from the offsets up to the root.

    An empty table gives a single empty level. Null offsets and negative ones are nodes
    beside the others on every level, so the highest level then has up to three nodes.
    """
    levels = [written(record_digests(records, offset), "merkle")]
    low, high = levels[0].agg(F.min("node"), F.max("node")).first()
    while low != high and (low, high) != (-1, 0):  # ranges below and above zero never meet
        # A range has at most FANOUT children, so its ordered list is short.
        children = F.sort_array(F.collect_list(F.concat_ws(":", F.format_string("%020d", "node"), "digest")))
        nodes = levels[-1].groupBy(F.floor(F.col("node") / FANOUT).alias("node")).agg(F.sha2(F.array_join(children, ","), 256).alias("digest"))
        levels.append(written(nodes, "merkle"))
        low, high = low // FANOUT, high // FANOUT
    return levels


def audit_replica(tree: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Offsets at which two trees differ: offset and status (changed, missing or extra).

    ``missing`` offsets exist only in the first tree, ``extra`` ones only in the replica.
    The comparison starts at the highest level that both trees have and descends only
    below nodes that differ.
    """
    differing = None
    for level in range(min(len(tree), len(replica)) - 1, -1, -1):
        ours = tree[level].select("node", F.col("digest").alias("ours"))
        theirs = replica[level].select(F.col("node").alias("their_node"), F.col("digest").alias("theirs"))
        if differing is not None:
            ours = ours.join(differing, F.floor(F.col("node") / FANOUT).eqNullSafe(F.col("differs")), "left_semi")
            theirs = theirs.join(differing, F.floor(F.col("their_node") / FANOUT).eqNullSafe(F.col("differs")), "left_semi")
        pairs = ours.join(theirs, F.col("node").eqNullSafe(F.col("their_node")), "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        found = written(
            pairs.select(
                F.coalesce("node", "their_node").alias("differs"),
                F.when(F.col("ours").isNull(), "extra").when(F.col("theirs").isNull(), "missing").otherwise("changed").alias("status"),
            ),
            "audit",
        )
        differing = found.select("differs")
    return found.select(F.col("differs").alias("offset"), "status")
