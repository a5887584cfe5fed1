"""Quality rules with thresholds learned from the corpus, per language and source.

Fixed limits on such things as symbols or repetition fit one kind of text and misjudge
others. Here every document gets a few measures; their distribution is kept as quantile
sketches, first for each language and source, then merged to one for each language and one
for all. A document is rejected if a measure lies far outside what is usual for its group,
or if it fails one of two base rules. Everything is built-in functions, so the texts never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresko.session import written

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Documents that a language and source need for thresholds of their own.
POOL_DOCS = 200
#: A measure may lie this many times the middle half's width outside the middle half.
FENCE = 3.0
#: Sketches count values in steps of this size.
STEP = 0.005
#: How far each measure may always lie outside the middle half.
ALWAYS_USUAL = {"symbols_per_char": 0.02, "dup_line_share": 0.35, "repeat_share": 0.35, "word_length": 1.25}


def measures() -> dict[str, Column]:
    """The measures that are compared within a group, from the counts of ``measure_texts``."""
    return {
        "symbols_per_char": F.try_divide("n_symbols", "word_chars"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
        "word_length": F.try_divide("word_chars", "n_words"),
    }


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, but with counts of its words, symbols and repetitions.

    n_words; word_chars (code points in words); n_symbols (of ``#*$%&|<>``); n_lines (lines
    with a word); n_dup_lines (those equal to an earlier one); n_repeat_words (words within
    a run of three words that the text holds twice or more). A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *(c for c in docs.columns if c != "text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    # Runs of three words next to each other in hash order are equal: sorting finds them in
    # a long text as well.
    triples = F.transform("words", lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    sorted_triples = split.withColumn("triples", F.sort_array(F.slice(triples, 1, F.greatest(F.size("words") - 2, F.lit(0)))))

    def same(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("triples", j)["h"] == x["h"], F.lit(False))

    twice = F.filter("triples", lambda x, j: same(x, j - 1) | same(x, j + 1))
    starts = sorted_triples.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    # Each run adds three words, less those that the next run covers as well.
    covered = F.transform("starts", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("starts", j + 1) - p, F.lit(3))))
    return starts.select(
        *(c for c in docs.columns if c != "text"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
    )


def learn_fences(measured: DataFrame) -> DataFrame:
    """(lang, source, fences): the range of each measure that is usual for the documents of a group.

    A sketch is the number of documents for each step of a measure. Sketches of one
    language's small sources are merged into a common pool, and those of languages that
    stay small into a pool for all. They merge by addition, so neither partitioning nor
    order changes a threshold. Null languages and sources are groups like others.
    """
    values = F.array(*(F.struct(F.lit(name).alias("measure"), F.round(value / STEP).cast("long").alias("step")) for name, value in measures().items()))
    sketches = (
        measured.select("lang", "source", F.explode(values).alias("v"))
        .where("v.step IS NOT NULL")
        .groupBy("lang", "source", "v.measure", "v.step")
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    groups = measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs"))
    small = F.when(F.col("docs") < POOL_DOCS, F.col("docs"))
    in_language = F.sum(small).over(Window.partitionBy("lang"))
    pools = groups.select(
        F.col("lang").alias("l"),
        F.col("source").alias("s"),
        F.when(small.isNull(), F.to_json(F.struct("lang", "source"))).when(in_language >= POOL_DOCS, F.to_json(F.struct("lang"))).otherwise("all").alias("pool"),
    )
    merged = (
        sketches.join(pools, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
        .groupBy("pool", "measure", "step")
        .agg(F.sum("docs").alias("docs"))
    )
    so_far = Window.partitionBy("pool", "measure").orderBy("step")
    share = merged.withColumn("share", F.sum("docs").over(so_far) / F.sum("docs").over(Window.partitionBy("pool", "measure")))
    quartiles = share.groupBy("pool", "measure").agg(
        *(F.min(F.when(F.col("share") >= q, F.col("step") * STEP)).alias(name) for q, name in ((0.25, "low"), (0.75, "high")))
    )
    always = F.element_at(F.create_map(*(F.lit(x) for pair in ALWAYS_USUAL.items() for x in pair)), F.col("measure"))
    slack = F.greatest(always, FENCE * (F.col("high") - F.col("low")))
    fences = quartiles.groupBy("pool").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", F.struct((F.col("low") - slack).alias("low"), (F.col("high") + slack).alias("high"))))).alias("fences")
    )
    return pools.join(fences, "pool", "left").select(F.col("l").alias("lang"), F.col("s").alias("source"), "fences")


#: What ``judge_texts`` adds to each row.
JUDGED = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def judge_texts(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without its text, with its counts, base_failed and kept.

    ``docs`` has text, lang and source; other columns are passed on, but for those named
    like one of the results, which give way. A text fails the base
    rules with fewer than 50 words or more than half of its words repeated; so null, empty
    and blank texts fail. One that passes is kept unless a measure lies outside the fences
    of its language and source. Repeated rows are judged one by one. An empty table gives
    an empty result.
    """
    others = F.struct(*(c for c in docs.columns if c not in ("text", *JUDGED)))
    measured = written(measure_texts(docs.select("text", "lang", "source", others.alias("others"))), "measures")
    fences = learn_fences(measured).select(F.col("lang").alias("l"), F.col("source").alias("s"), "fences")
    unusual = F.lit(False)
    for name, value in measures().items():
        usual = F.element_at("fences", name)
        unusual = unusual | F.coalesce((value < usual["low"]) | (value > usual["high"]), F.lit(False))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    joined = measured.join(fences, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    return joined.select("others.*", *JUDGED[:-2], base_failed.alias("base_failed"), (~base_failed & ~unusual).alias("kept"))
