"""Find benchmark passages in a corpus by winnowed fingerprints.

A passage counts as leaked where a window of ten of its words occurs in a document; an
item with fewer words is one window. Comparing every window of the corpus would be far too
much, so both sides keep only a few word k-grams: of each run of neighbouring k-grams the
one with the smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). With
k-grams of half a window and runs of the other half, every shared window holds a
fingerprint that both sides kept. Fingerprints of documents are joined with those of the
benchmark, and around each hit the windows are compared word for word. Everything is
built-in functions, so the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresko.session import written

WINDOW_WORDS = 10
#: Up to so many fingerprints or windows of the benchmark are sent to every executor.
BROADCAST_ROWS = 500_000
NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_words(text: str) -> Column:
    """The words of a text: runs of digits, ASCII letters in lower case and non-ASCII characters."""
    text = F.coalesce(F.col(text), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.octet_length(text) == F.length(text)
    low = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return F.array_remove(F.split(low, NOT_A_WORD), "")


def gram_hashes(words: str, size: int) -> Column:
    """A hash for every word with the ``size - 1`` words after it; near the end with fewer."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + j) for j in range(1, size))))


def winnow(grams: str, run: int) -> Column:
    """The smallest of each ``run`` neighbouring hashes, every value once."""
    if run == 1:
        return F.array_distinct(grams)
    return F.array_distinct(F.transform(grams, lambda g, i: F.least(g, *(F.get(grams, i + j) for j in range(1, run)))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit (words inside a leaked window) and item_ids (sorted as strings).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. There is one row for each
    row of ``docs``; rows that share a doc_id are taken for copies of one document and get
    the hits of all. A null text has no words and never hits; an item without words is
    never found. Without a benchmark nothing hits. Other columns are not read. The items
    found in one document are gathered in its row.
    """
    items = benchmark.select("item_id", benchmark_words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    shared = written(
        items.select("item_id", length.alias("length"), F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, length), " "))).alias("window")).distinct(),
        "benchmark-windows",
    )
    windows = shared.select("length", "window").distinct()
    n_windows = windows.count()
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most one for each size up to a full window
    split = docs.select("doc_id", benchmark_words("text").alias("words"))
    hits = None
    for size in lengths:
        found = _hits(split, windows.where(F.col("length") == size), size, n_windows <= BROADCAST_ROWS)
        hits = found if hits is None else hits.unionByName(found)
    counts = docs.select("doc_id", F.size(benchmark_words("text")).cast("long").alias("n_words"))
    if hits is None:
        return counts.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    hits = written(hits, "leaks")
    # Words of overlapping windows count once: each window adds what lies beyond the furthest end so far.
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).alias("n"), F.greatest(s["end"], a["reach"]).alias("reach")
        ),
        lambda a: a["n"].cast("long"),
    )
    n_hit = hits.groupBy("doc_id").agg(covered.alias("n_hit"))
    leaked = hits.select("doc_id", "window").distinct().join(shared, "window").select("doc_id", F.col("item_id").cast("string").alias("item_id")).distinct()
    item_ids = leaked.groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    return counts.join(n_hit.join(item_ids, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def _hits(split: DataFrame, windows: DataFrame, size: int, small: bool) -> DataFrame:
    """(doc_id, start, length, window) of every occurrence in ``split`` of windows of ``size`` words."""
    gram = (size + 1) // 2
    run = size - gram + 1

    def grams(rows: DataFrame) -> DataFrame:
        return rows.withColumn("grams", gram_hashes("words", gram))

    # In a window of the benchmark the whole run is inside, so its smallest hash is the one kept.
    inside = grams(windows.withColumn("words", F.split("window", " ")))
    prints = inside.select(F.array_min(F.slice("grams", 1, run)).alias("print")).distinct()
    around = _around_known(grams(split), prints, size, run) if small else _around_all(grams(split), size, run).join(prints, "print")
    starts = F.filter(F.sequence(F.lit(0), F.lit(run - 1)), lambda i: i + size <= F.size("near"))
    near = around.select(
        "doc_id", "from", F.explode(F.transform(starts, lambda i: F.struct(i.alias("i"), F.array_join(F.slice("near", i + 1, size), " ").alias("window")))).alias("w")
    ).select("doc_id", (F.col("from") + F.col("w.i")).alias("start"), "w.window")
    return near.join(F.broadcast(windows) if small else windows, "window").select("doc_id", "start", "length", "window").distinct()


def _around_known(split: DataFrame, prints: DataFrame, size: int, run: int) -> DataFrame:
    """(doc_id, from, near): the words around each fingerprint of ``prints``, which every executor holds."""
    marked = split.withColumn("print", F.explode(winnow("grams", run))).join(F.broadcast(prints), "print")
    # A document may hold the k-gram several times; each place is looked at with the words around it.
    places = F.filter(F.transform("grams", lambda g, i: F.when(g == F.col("print"), i)), lambda i: i.isNotNull())
    return marked.select("doc_id", F.explode(places).alias("place"), "words").select(
        "doc_id",
        F.greatest(F.col("place") - run + 1, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(F.col("place") - run + 2, F.lit(1)), F.least(F.col("place"), F.lit(run - 1)) + size).alias("near"),
    )


def _around_all(split: DataFrame, size: int, run: int) -> DataFrame:
    """(doc_id, print, from, near) of every fingerprint, so that no text has to be shuffled or searched again.

    Winnowing carries the place of each smallest hash along; the work grows in proportion to the text.
    """
    placed = split.withColumn("placed", F.transform("grams", lambda g, i: F.struct(g.alias("print"), i.alias("place"))))
    smallest = F.transform("placed", lambda p, i: F.least(p, *(F.get("placed", i + j) for j in range(run)))["place"])

    def piece(place: Column) -> Column:
        start = F.greatest(place - run + 1, F.lit(0))
        near = F.transform(F.sequence(start, F.least(place + size, F.size("words")) - 1), lambda i: F.get("words", i))
        return F.struct(F.get("placed", place)["print"].alias("print"), start.alias("from"), near.alias("near"))

    marked = placed.withColumn("places", F.array_distinct(smallest))
    return marked.select("doc_id", F.inline(F.transform("places", piece)))
