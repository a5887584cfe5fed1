"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

A document is the set of its distinct five-word shingles. One hash function splits the
hash range into bins and keeps the smallest shingle hash of each; an empty bin borrows
from a bin that is filled, chosen at random but alike for all documents ("optimal
densification", Shrivastava 2017). Bands of neighbouring bins are buckets: documents of
the wanted similarity share at least one bucket but for about one pair in a million.

Documents with equal sets are one class, and only its smallest id goes on. Within a bucket
each class is compared with one hub alone, a star instead of all pairs. Classes that this
links need no further comparison among themselves. Where a bucket still holds several
groups, an exact filter finds the pairs between them that can be similar. Every link is
confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresko.llm.byte_text import hash_spans, lower_ascii, mix, slices, text_bytes, word_spans
from adresko.plans.graph import connected_components
from adresko.session import written

SHINGLE_WORDS = 5
MIN_PERCENT = 85
#: Bins of a document at most. Wider bands make fewer chance meetings, but need more bins.
MOST_BINS = 420

_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def band_layout(min_percent: int) -> tuple[int, int]:
    """(bands, bins of each) with which one pair in a million of just this similarity shares no bucket."""
    for width in range(16, 0, -1):
        bands = round(math.log(1e-6) / math.log(1 - (min_percent / 100) ** width))
        if bands * width <= MOST_BINS:
            return bands, width
    raise ValueError(f"{min_percent}% is too low a similarity for {MOST_BINS} bins")


@lru_cache
def _bins(min_percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower edges of the bins, the order in which an empty bin looks for a filled one, and factors by band."""
    bands, width = band_layout(min_percent)
    bins = bands * width
    edges = (np.arange(bins, dtype=np.uint64) * np.uint64((1 << 64) // bins)).astype(np.uint64)
    search = np.argsort(np.random.default_rng(1).random((bins, bins)), axis=1).argsort(axis=1).astype(np.int16)
    return edges, search, np.random.default_rng(2).integers(0, 1 << 63, (bands, width), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; empty without words."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    runs = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k, factor in enumerate(_PLACES):
        runs += words[k : k + len(runs)] * factor
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
        elif b > a:  # fewer words than a shingle has: all of them are one
            yield mix((words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64)[None] + np.uint64(b - a))
        else:
            yield words[:0]


def bucket_keys(shingles: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """The keys of the buckets, one for each band, of a set that is not empty."""
    edges, search, odd = _bins(min_percent)
    at = np.searchsorted(shingles, edges)
    filled_bins = np.append(at[1:], len(shingles)) > at
    smallest = np.zeros(len(edges), np.uint64)
    smallest[filled_bins] = shingles[at[filled_bins]]
    filled, empty = np.flatnonzero(filled_bins), np.flatnonzero(~filled_bins)
    if len(empty):
        smallest[empty] = smallest[filled[search[np.ix_(empty, filled)].argmin(axis=1)]]
    return mix((smallest.reshape(odd.shape) * odd).sum(axis=1, dtype=np.uint64) + np.arange(len(odd), dtype=np.uint64))


def _features(min_percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            sizes, sums, mixed, keys = [], [], [], []
            for s in shingle_sets(rows.column("text")):
                sizes.append(len(s))
                sums.append(s.sum(dtype=np.uint64))
                mixed.append(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                keys.append(bucket_keys(s, min_percent).view(np.int64) if len(s) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sums, mixed)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "keys"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            sets = [s.tobytes() for s in shingle_sets(rows.column("text"))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _similar(min_percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= min_percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirm_links(pairs: DataFrame, sets: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The pairs (a, b) whose full shingle sets, from (id, shingles), are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(partial(_similar, min_percent), "a long, b long")


def pairs_between_groups(sets: DataFrame, groups: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """All pairs (a, b) of different groups that can be similar enough; ``groups`` has (id, group).

    Similar sets share one of their rarest shingles: with so many common ones, not all of
    the common ones can be outside the rarest of a set, 15% of it for a similarity of 85% (prefix filtering; Bayardo, Ma
    and Srikant, 2007). Shingles that a single set holds fill these places without making
    a pair, so documents that merely share a frequent passage drop out here.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column("shingles")]
            size = np.array([len(f) for f in found], np.int64)
            columns = [np.repeat(batch.column(c).to_numpy(), size) for c in ("id", "group")]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(np.repeat(size, size)), pa.array(np.concatenate(found) if found else size)], ["id", "group", "size", "shingle"]
            )

    rows = sets.join(groups, "id").select("id", "group", "shingles").mapInArrow(unpack, "id long, group long, size long, shingle long")
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), F.min("group").alias("g"), F.max("group").alias("h")).where("docs > 1")
    held = rows.join(shared, "shingle")
    place = F.row_number().over(Window.partitionBy("id").orderBy("docs", "shingle"))
    alone = F.col("size") - F.count(F.lit(1)).over(Window.partitionBy("id"))
    rarest = F.col("size") - F.ceil(F.col("size") * min_percent / 100) + 1
    rare = written(
        held.select("shingle", "id", "group", "size", (F.col("size") - alone).alias("common"), (place + alone).alias("place"), "g", "h")
        .where((F.col("place") <= rarest) & (F.col("g") != F.col("h")))
        .drop("g", "h"),
        "rare-shingles",
    )
    other = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "group", "size", "common", "place")))
    # The number of shingles that these two have to share. Neither can share more than it has in
    # common with any other, and one of the shared ones is among the rarest of both.
    needed = F.ceil(min_percent * (F.col("size") + F.col("other_size")) / (100 + min_percent))
    return (
        rare.join(other, "shingle")
        .where((F.col("id") < F.col("other_id")) & (F.col("group") != F.col("other_group")))
        .where(F.least("common", "other_common") >= needed)
        .where((F.col("place") <= F.col("size") - needed + 1) & (F.col("other_place") <= F.col("other_size") - needed + 1))
        .select(F.col("id").alias("a"), F.col("other_id").alias("b"))
        .distinct()
    )


def link_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over similar documents.

    Two documents are linked if at least ``min_percent`` of their joint shingles are common. ``docs``
    has doc_id (an integer) and text; other columns are not read. A text without words,
    null included, has no shingles and stays alone. Rows that share a doc_id stay rows of
    their own; where their texts differ, the links of both count for both.
    """
    features = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(partial(_features, min_percent), "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>"), "minhash")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = features.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = written(features.drop("keys").join(classes, same, "left").select("doc_id", "n_shingles", "first"), "classes")
    chosen = features.join(members.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    rows = chosen.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key")).distinct()
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = written(rows.join(shared, "key"), "buckets")
    ids = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = written(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text").mapInArrow(_sets, "id long, shingles binary"), "shingle-sets")

    # The hub of a bucket is the document with most company in all of its buckets: the original
    # of many edited copies rather than one of them. Each document meets its most frequent hub.
    company = buckets.groupBy("id").agg(F.sum("n").alias("company"))
    rated = written(buckets.join(company, "id"), "rated-buckets")
    hubs = rated.groupBy("key").agg(F.max(F.struct("company", "id")).alias("hub"))
    met = rated.join(hubs, "key").where("id <> hub.id").groupBy("id", "hub").agg(F.count(F.lit(1)).alias("times"))
    star = met.groupBy("id").agg(F.max(F.struct("times", "hub")).alias("best")).select(F.col("best.hub.id").alias("a"), F.col("id").alias("b"))
    links = written(confirm_links(star, sets, min_percent), "links")
    groups = written(connected_components(links), "groups")

    labelled = buckets.join(groups, buckets["id"] == groups["node"], "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    split = labelled.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    unsettled = written(labelled.join(split, "key", "left_semi").select("id", "group").distinct(), "unsettled")
    more = confirm_links(written(pairs_between_groups(sets, unsettled, min_percent), "pairs"), sets, min_percent)
    copies = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    found = connected_components(links.unionByName(more).unionByName(copies))
    return members.join(found, members["doc_id"] == found["node"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
