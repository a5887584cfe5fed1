"""Mix sources to target weights by dependent rounding of each document's copies.

A source that should give ``target`` of its ``source_size`` words repeats each document
``target / source_size`` times on average. The whole part is certain; the fraction is
settled by pivotal rounding (Deville and Tille, 1998). Two open documents meet, and words
move at random from one to the other until one of them is fully in or fully out. The
moves keep the source's number of words and each document's chance. Groups of a bounded
number of documents settle side by side and leave at most one open document each; these
meet again in groups on the next level, up to one last open document for each source. So
a source that holds most of the corpus is spread over many tasks, and its words miss the
target by less than one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresko.session import written

LEAF_DOCS = 20_000
TREE_FANOUT = 1_000
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for a null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target, source_docs) from rows of (source, size).

    Sources in order of their names, null last, take the weights in turn and share the
    total by weight. A target stops at ``most_repeats`` times the source's size, and what
    it leaves is shared again by weight. All others then have the same level, their words
    for each unit of weight: it is the highest of the levels found by taking the sources
    with the lowest limits for their weight as full, one more each time. There is one row
    for each source, so the ordering is small work.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    ranked = totals.select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most_repeats).cast("double").alias("limit"),
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far, everyone = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full, used = F.coalesce(F.sum("limit").over(so_far), F.lit(0.0)), F.coalesce(F.sum("weight").over(so_far), F.lit(0))
    level = (F.sum("source_size").over(everyone) - full) / (F.sum("weight").over(everyone) - used)
    levelled = ranked.withColumn("level", level)
    return levelled.select(
        "source",
        "source_size",
        F.least("limit", F.col("weight") * F.max("level").over(everyone)).alias("target"),
        "source_docs",
    )


def _settle(group: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Pivotal rounding within one group: all but one document at most get a chance of 0 or 1."""
    group = group.sort_values(["doc_id", "size", "part"], ignore_index=True)
    chance, size = group["chance"].tolist(), group["size"].tolist()
    first = group.iloc[0]
    key = f"{seed}:{first['source']}:{first['doc_id']}:{len(group)}".encode()
    draw = np.random.default_rng(int.from_bytes(hashlib.sha256(key).digest()[:8], "little")).random(len(group)).tolist()
    held = -1
    for i, p in enumerate(chance):
        if not 0 < p < 1:
            continue
        if held < 0:
            held = i
            continue
        q, a, b = chance[held], size[held], size[i]
        up, down = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)  # words that can move to and from the held one
        gain = up if draw[i] * (up + down) < down else -down
        q, p = q + gain / a, p - gain / b
        q, p = (float(round(x)) if abs(x - round(x)) < 1e-9 else x for x in (q, p))
        chance[held], chance[i] = q, p
        held = i if 0 < p < 1 else held if 0 < q < 1 else -1
    return group.assign(chance=chance)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target and copies: how often the mix repeats each document.

    ``docs`` has doc_id, text and source; other columns are not read. Size is the number
    of words, so a null, empty or blank text has size 0 and no copies. Null is a source of
    its own. Rows that share a doc_id are documents of their own. The result depends on
    the rows and the seed alone, not on how they are partitioned. An empty table gives an
    empty result.
    """
    sizes = written(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = written(source_targets(sizes, weights, most_repeats), "targets").alias("t")
    repeats = F.col("target") / F.col("source_size")
    rows = sizes.alias("s").join(targets, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "s.source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor(repeats)).otherwise(0).cast("long").alias("whole"),
        F.when(F.col("size") > 0, repeats - F.floor(repeats)).otherwise(0.0).alias("chance"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("source_docs") / LEAF_DOCS)).alias("part"),
    )
    done = []
    while True:
        rows = written(
            rows.groupBy("source", "part").applyInPandas(lambda group: _settle(group, seed), rows.schema), "mix"
        )
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(rows.where(~is_open))
        rows = rows.where(is_open)
        if not rows.agg(F.max("part")).first()[0]:
            break
        rows = rows.withColumn("part", F.floor(F.col("part") / TREE_FANOUT))
    # The last open document of a source is taken with the chance it has left.
    draw = F.pmod(F.xxhash64("doc_id", "source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    mixed = rows.withColumn("chance", F.when(draw < F.col("chance"), 1.0).otherwise(0.0))
    for part in done:
        mixed = mixed.unionByName(part)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"))
