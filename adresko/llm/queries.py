"""The corpus operators applied to the tables of a data folder, with production settings.

Each job takes (spark, data_dir), reads whole tables stored as ``<name>.parquet`` and
returns one row for each document, with digests that let two runs be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresko.llm.byte_bpe import decode_ids, encode_texts
from adresko.llm.contamination import find_leaks
from adresko.llm.domain_score import score_by_target
from adresko.llm.near_duplicates import link_near_duplicates
from adresko.llm.quality_rules import judge_texts
from adresko.llm.repeated_text import remove_repeats, repeat_summary
from adresko.llm.secret_scan import scan_secrets, secret_summary
from adresko.llm.source_mix import mix_sources
from adresko.llm.token_alignment import link_tokens
from adresko.llm.token_files import read_token_shards, token_summary, write_token_shards
from adresko.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as packed shards, and sum up what they hold."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_summary(read_token_shards(spark, path))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents; a source is an owner and a document a repository."""
    return secret_summary(scan_secrets(_table(spark, data_dir, "documents")))


def score_against_good_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy difference of all documents between good texts and the whole corpus.

    The target model learns from all documents labelled good and not toxic; the background
    model learns from every document.
    """
    good = _table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id").distinct()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return score_by_target(docs.join(good.withColumn("is_target", F.lit(True)), "doc_id", "left"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to, and the one to keep of each."""
    linked = link_near_duplicates(_table(spark, data_dir, "documents"), min_percent=85)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_texts(_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in how many of its items."""
    found = find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that repeat earlier ones."""
    return repeat_summary(remove_repeats(_table(spark, data_dir, "documents")))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of all documents, and the texts that they decode to, as digests."""
    path = tokenizer_path(BYTE_TOKENIZER_FILE)
    decoded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def align_two_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of two tokenizers cover the same text, and how usual each link is."""
    files = (tokenizer_path(name) for name in (BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE))
    return link_tokens(_table(spark, data_dir, "documents"), *files)
