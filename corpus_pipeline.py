"""Prepare a corpus for training: clean, deduplicate, decontaminate, mix and tokenise it.

Every stage takes (spark, docs, data_dir) and returns the documents that go on, with the
columns of ``documents``; the last one returns the token ids. ``run`` stores each stage's
result as Parquet and reads it back, so a stage never repeats the work of those before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresko.llm.contamination import find_leaks
from adresko.llm.near_duplicates import link_near_duplicates
from adresko.llm.quality_rules import judge_texts
from adresko.llm.queries import tokenizer_path
from adresko.llm.source_mix import mix_sources
from adresko.llm.token_files import read_token_shards, write_token_shards
from adresko.session import scratch_path, written


def _with_key(docs: DataFrame) -> DataFrame:
    """The documents with row_key, a hash of all their columns.

    Decisions are joined back on it. So rows with a null doc_id take part, different texts
    under one doc_id are told apart, and equal rows share their fate.
    """
    return docs.withColumn("row_key", F.xxhash64(*docs.columns, *map(F.isnull, docs.columns)))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = _with_key(docs)
    kept = judge_texts(keyed.select("row_key", "lang", "source", "text")).where("kept").select("row_key")
    return keyed.join(kept.distinct(), "row_key", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its shingles, the one with the smallest doc_id."""
    keyed = _with_key(docs)
    groups = link_near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), min_percent=80)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = keyed.select("doc_id", "row_key").join(groups, "row_key").groupBy("component_id").agg(smallest.alias("first"))
    return keyed.join(kept.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    keyed = _with_key(docs)
    leaked = find_leaks(keyed.select(F.col("row_key").alias("doc_id"), "text"), benchmark).where("n_hit > 0").select(F.col("doc_id").alias("row_key"))
    return keyed.join(leaked.distinct(), "row_key", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    keyed = _with_key(docs)
    copies = mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "text", "source")).where("copies > 0")
    copies = copies.select(F.col("doc_id").alias("row_key"), "copies").dropDuplicates(["row_key"])
    return keyed.join(copies, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token shards of the final corpus, read back: doc_id, start, n_tokens and ids."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(docs, path, tokenizer_path())
    return read_token_shards(spark, path)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
