"""Find words that repeat in a loop, such as a phrase said over and over.

A run is a stretch of words in which each equals the one ``period`` words before, at least
four periods and six words long, that neither neighbour continues. Every word of a run
occurs in it four times or more. So words that are rarer than that within their segment
cannot belong to one, and split it; their absence makes other words rare in turn, and the
parts are split again until nothing changes. Ordinary text is gone after a few rounds.

What survives is scanned lag by lag. A run of four periods holds three places next to each
other, a period apart, that match the word one lag on. Only around such places are all
words compared, so a scan of ``n`` words over all lags looks at about ``n log n`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresko.llm.byte_text import hash_spans, slices, text_bytes, word_spans

MIN_PERIODS = 4
MIN_WORDS = 6


def surviving_segments(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches in which every word occurs often enough for a run.

    ``words`` are non-negative numbers and ``text`` says which text each belongs to.
    """
    at, whole, parts = np.arange(len(words)), text, []
    while len(at):
        part = np.cumsum(np.append(True, (np.diff(at) > 1) | (np.diff(whole) != 0))[: len(at)]) - 1
        key = part * (int(words.max()) + 1) + words[at]
        order = np.argsort(key, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        count = np.empty(len(at), np.int64)
        count[order] = np.repeat(np.diff(np.append(edges, len(at))), np.diff(np.append(edges, len(at))))
        size = np.bincount(part)
        kept = (count >= MIN_PERIODS) & (size[part] >= MIN_WORDS)
        stable = np.bincount(part, kept) == size
        ends = np.cumsum(size)
        parts += [(at[e - n], at[e - 1] + 1) for e, n in zip(ends[stable].tolist(), size[stable].tolist(), strict=True)]
        again = kept & ~stable[part]
        # A part keeps a number of its own, so that neighbours of two parts never join.
        at, whole = at[again], part[again]
    return sorted((int(a), int(b)) for a, b in parts)


def _stretches(match: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of at least so many true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], match.view(np.int8), [0]])))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if b - a >= least:
            yield a, b


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs within one segment, by start and period."""
    runs: list[tuple[int, int, int]] = []
    long: list[tuple[int, int, int]] = []  # start, end and period of runs with room for this lag
    for lag in range(1, len(words) // MIN_PERIODS + 1):
        places = words[:-lag:lag] == words[lag::lag]
        near = places[:-2] & places[1:-1] & places[2:]
        if not near.any():
            continue
        least = max(MIN_WORDS, MIN_PERIODS * lag) - lag
        long = [r for r in long if r[1] - r[0] >= 2 * lag]
        found = []
        for a, b in _stretches(near, 1):
            # The places before and after do not match, so no run goes beyond them.
            ranges = [(max((a - 1) * lag + 1, 0), min((b + 2) * lag, len(words) - lag))]
            for start, end, period in long:
                if lag % period == 0:  # known to match; another run shares less than a lag and a period with it
                    ranges = [r for x, y in ranges for r in ((x, min(y, start + period)), (max(x, end - lag - period), y)) if r[1] - r[0] >= least]
            for x, y in ranges:
                found += [(x + s, x + e + lag, lag) for s, e in _stretches(words[x:y] == words[x + lag : y + lag], least)]
        long += found
        runs += [(start, end - start, lag) for start, end, _ in found]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapse(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    starts, ends = starts[kept], ends[kept]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    stays = np.cumsum(edge[:-1]).astype(bool)
    # The white space before a word becomes its space, but for the first word of a text.
    gaps = starts[np.append(True, np.diff(text) != 0)[: len(text)] == 0] - 1
    stays[gaps] = True
    data = data.copy()
    data[gaps] = 32
    bounds = np.append(0, np.cumsum(stays))[offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds), pa.py_buffer(data[stays])).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words) and ``collapsed`` for every row of ``docs``.

    Runs come by start, then period, which is the smallest one of its words. ``collapsed``
    has the words joined by single spaces, without those that any run holds after its first
    period. Words are separated by ASCII white space; a null, empty or blank text has none.
    Rows are independent, so repeated and null doc_ids stay as they are; other columns are
    not read. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"))
                starts, ends, first = word_spans(data, offsets)
                words = np.unique(hash_spans(data, starts, ends), return_inverse=True)[1]
                text = np.repeat(np.arange(len(rows)), np.diff(first))
                runs: list[list[dict[str, int]]] = [[] for _ in range(len(rows))]
                kept = np.ones(len(words), bool)
                for a, b in surviving_segments(words, text):
                    begin = int(first[text[a]])
                    for start, length, period in scan_lags(words[a:b]):
                        runs[text[a]].append({"start": a - begin + start, "length": length, "period": period})
                        kept[a + start + period : a + start + length] = False
                kinds = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(runs, kinds), _collapse(data, offsets, starts, ends, first, kept)], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """For each row of ``find_runs``: the number of runs, the longest one and digests of all.

    Of equally long runs the first counts. ``exponent_milli`` is its length in thousandths
    of its period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("longest", longest).select(
        "doc_id", "runs", "collapsed", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period")
    )
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.floor(1000 * F.col("length") / F.col("period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
