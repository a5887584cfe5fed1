"""Remove passages that repeat earlier documents, with a logarithmic family of suffix indexes.

Every string of ``LENGTH`` bytes has an anchor: the place in it whose next ``ANCHOR`` bytes
have the smallest hash. Neighbouring strings mostly share their anchor, and together they
form a run. Equal strings have equal anchors, so a sparse suffix array, which holds only the
suffixes that start at anchors, finds them wherever they occur.

Documents come in batches, ascending by id. The suffix array of a batch is merge-scanned
against every existing level; an anchor found there or in two documents of the batch is
shared. New anchors become a level, and two levels of the same rank merge into one of the
next, so there are few levels and an entry is rewritten only as often as the index doubles.

Only the runs around shared anchors, a small part of the text, are then matched at full
length. A run that equals one of an earlier document repeats as a whole. Unlike runs can
still share some strings, as at the two ends of a copied passage. Such strings agree on
``CONTEXT`` bytes before or after the anchor too, and where runs do, their strings are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresko.llm.byte_text import hash_spans, slices, text_bytes
from adresko.session import passing_steps, written

LENGTH = 50
ANCHOR = 20
#: A string reaches so far beyond its anchor on one side at least.
CONTEXT = (LENGTH - ANCHOR) // 2
BATCHES = 4
#: Text per vectorised step; its arrays stay in the processor's cache.
SLICE_BYTES = 1 << 18

_RUN = "key long, run long, before int, after int, doc_id long, start long, length long, anchor long"
_STRING = "key int, string long, doc_id long, start long"


def _anchored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, anchor, anchor hash, start, end) of all runs, as positions in ``data``."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    places = np.arange(len(data) - ANCHOR + 1)
    grams = hash_spans(data, places, places + ANCHOR)
    # Hash first, then place: of equal anchors in one string the leftmost counts.
    best, span = (grams >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64), 1
    while span < LENGTH - ANCHOR + 1:
        step = min(span, LENGTH - ANCHOR + 1 - span)
        best, span = np.minimum(best[:-step], best[step:]), span + step
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= offsets[row + 1]
    change = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(whole & np.r_[True, change])
    ends = np.flatnonzero(whole & np.r_[change | ~whole[1:], True]) + LENGTH
    return row[starts], anchor[starts], grams[anchor[starts]].view(np.int64), starts, ends


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text", SLICE_BYTES):
            row, _, key, _, _ = _anchored(*text_bytes(rows.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(key), rows.column("doc_id").take(pa.array(row))], ["key", "doc_id"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(rows.column("text"))
            row, anchor, key, start, end = _anchored(data, offsets)
            run = hash_spans(data, start, end).view(np.int64)
            before = hash_spans(data, np.maximum(anchor - CONTEXT, 0), anchor + ANCHOR).astype(np.uint32).view(np.int32)
            after = hash_spans(data, anchor, np.minimum(anchor + ANCHOR + CONTEXT, len(data))).astype(np.uint32).view(np.int32)
            doc_id = rows.column("doc_id").take(pa.array(row))
            columns = [pa.array(key), pa.array(run), pa.array(before), pa.array(after), doc_id, pa.array(start - offsets[row]), pa.array(end - start), pa.array(anchor - offsets[row])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "run", "before", "after", "doc_id", "start", "length", "anchor"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings that start in the ranges listed for each document, as hashes."""
    for batch in batches:
        for k in range(batch.num_rows):
            data, _ = text_bytes(batch.column("text").slice(k, 1))
            ranges = batch.column("ranges")[k].values
            start, end, key = (ranges.field(c).to_numpy() for c in ("start", "end", "key"))
            count = end - start
            begin = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            string = hash_spans(data, begin, begin + LENGTH).view(np.int64)
            doc_id = np.full(len(begin), batch.column("doc_id")[k].as_py())
            yield pa.RecordBatch.from_arrays([*map(pa.array, (np.repeat(key, count), string, doc_id, begin))], ["key", "string", "doc_id", "start"])


def in_batches(docs: DataFrame, batches: int) -> list[DataFrame]:
    """The documents in about equal parts, ascending by id."""
    shares = [k / batches for k in range(1, batches)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or [])) if shares else []
    if not cuts:
        return [docs]
    inner = [docs.where(F.col("doc_id").between(low + 1, high)) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    return [docs.where(F.col("doc_id") <= cuts[0]), *inner, docs.where(F.col("doc_id") > cuts[-1])]


def shared_anchors(parts: list[DataFrame], step: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The keys of anchors that occur in more than one document; a key can come repeatedly.

    ``step`` stores the levels, which the result still reads.
    """
    levels: list[tuple[int, DataFrame]] = []
    shared: list[DataFrame] = []
    for part in parts:
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (rank, newer), (_, older) = levels.pop(), levels.pop()
            merged = older.unionByName(newer).repartition("key").sortWithinPartitions("key")
            levels.append((rank + 1, step(merged, "level")))
        entries = part.mapInArrow(_anchors, "key long, doc_id long")
        # Entries of older levels have no document here.
        scanned = reduce(DataFrame.unionByName, (level.withColumn("doc_id", F.lit(None).cast("long")) for _, level in levels), entries)
        found = scanned.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bool_or(F.col("doc_id").isNull()).alias("known"))
        array = step(found.where("low IS NOT NULL").select("key", "known", (F.col("known") | (F.col("low") < F.col("high"))).alias("shared")), "suffix-array")
        shared.append(array.where("shared").select("key"))
        levels.append((0, array.where("NOT known").select("key")))
    return reduce(DataFrame.unionByName, shared)


def find_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, start, end) of byte ranges that repeat a document with a smaller id; they may overlap."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    parts = in_batches(docs, batches)
    spark = docs.sparkSession
    with passing_steps(spark) as step:
        with passing_steps(spark) as run_step:
            with passing_steps(spark) as level_step:
                shared = run_step(shared_anchors(parts, level_step).distinct(), "shared-anchors").hint("shuffle_hash")
            runs = reduce(DataFrame.unionByName, [run_step(part.mapInArrow(_runs, _RUN).join(shared, "key", "left_semi"), "runs") for part in parts])
            lowest = (F.min(c).alias(c) for c in ("key", "before", "after"))
            first = run_step(runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), *lowest), "first-runs")
            whole = step(_whole_runs(runs, first), "whole-runs")
            ranges = step(_ranges_to_compare(runs, first, run_step), "ranges")
        return written(whole.unionByName(_shared_strings(docs, ranges, step)), "repeats")


def _whole_runs(runs: DataFrame, first: DataFrame) -> DataFrame:
    """Runs that equal one of an earlier document."""
    copied = first.where("low < high").select("run", "low").hint("shuffle_hash")
    return runs.join(copied, "run").where("doc_id > low").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))


def _ranges_to_compare(runs: DataFrame, first: DataFrame, step: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Where strings start that unlike runs can share, in the first document of each run."""
    # One number for a context and its side: even before the anchor, odd after it.
    before, after = (F.shiftleft(F.col(c).cast("long"), 1) for c in ("before", "after"))
    sides = first.select("run", "low", "key", F.explode(F.array(before, after + 1)).alias("beside"))
    alike = sides.groupBy("key", "beside").agg(F.min("low").alias("lowest"), F.max("low").alias("highest")).where("lowest < highest")
    alike = step(alike.select("key", "beside"), "alike-contexts").hint("shuffle_hash")
    unlike = sides.join(alike, ["key", "beside"], "left_semi").groupBy("run", "low").agg(
        F.bool_or(F.col("beside") % 2 == 0).alias("before_alike"),
        F.bool_or(F.col("beside") % 2 != 0).alias("after_alike"),
    )
    # Strings that start up to here hold the context before the anchor, those from here on the one after it.
    middle = F.col("anchor") - CONTEXT
    start = F.when(F.col("before_alike"), F.col("start")).otherwise(F.greatest("start", middle))
    end = F.col("start") + F.col("length") - LENGTH + 1
    end = F.when(F.col("after_alike"), end).otherwise(F.least(end, middle + 1))
    found = runs.join(unlike.hint("shuffle_hash"), "run").where("doc_id = low")
    return found.select("doc_id", start.alias("start"), end.alias("end"), F.shiftright("key", 32).cast("int").alias("key")).where("start < end")


def _shared_strings(docs: DataFrame, ranges: DataFrame, step: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Strings that start in the ranges and also in one of an earlier document."""
    by_doc = ranges.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "key"))).alias("ranges"))
    strings = step(docs.join(by_doc, "doc_id").select("doc_id", "text", "ranges").mapInArrow(_strings, _STRING), "strings")
    earliest = strings.groupBy("key", "string").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    earliest = step(earliest.drop("high"), "earliest-strings").hint("shuffle_hash")
    return strings.join(earliest, ["key", "string"]).where("doc_id > low").select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans"), strict=True):
            raw, kept, removed, at = (text.as_py() or "").encode(), [], [], 0
            ranges = spans.values
            for start, end in zip(ranges.field("start").to_pylist(), ranges.field("end").to_pylist(), strict=True) if ranges is not None else ():
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], end)
                else:
                    removed.append([start, end])
            for start, end in removed:
                kept.append(raw[at:start])
                at = end
            rows.append((doc_id, len(raw), [{"start": a, "end": b} for a, b in removed], b"".join([*kept, raw[at:]])))
        names = ["doc_id", "n_bytes", "removed", "kept"]
        types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """doc_id, n_bytes, removed (byte ranges, end exclusive) and kept (the bytes that stay).

    Removed is every byte inside a string of 50 bytes that also starts in a document with a
    smaller doc_id, judged on the texts as they come. ``docs`` has doc_id (an integer) and
    text; other columns are not read. A null text is empty. Rows that share a doc_id do not
    repeat each other, but what one of them repeats is removed at that place in all; a row
    with a null doc_id is kept whole. An empty table gives no rows.
    """
    found = find_repeats(docs, batches).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(found, "doc_id", "left")
    return rows.mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repeat_summary(cut: DataFrame) -> DataFrame:
    """Sizes and digest of what ``remove_repeats`` leaves of each document."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
