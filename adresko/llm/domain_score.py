"""Score documents by cross-entropy difference between two language models.

A target model learns from texts of the wanted kind, a background model from the whole
corpus. A document's score is its loss under the target model less its loss under the
background model, in bits for each word: the lower, the more it resembles the target
(Moore and Lewis, 2010). Both are interpolated bigram models.

The models are a stored table of counts, keyed by the 64-bit hashes of words and word
pairs, which grows with the corpus. The hash range is dealt into parts. Scoring takes
documents in blocks: the distinct words and pairs of a block are looked up part by part,
and their counts go back to the block. A word pair that every document has is thus one
entry of each block, not a key that gathers all documents.

Counting, looking up and scoring each go in rounds over a share of the parts or blocks.
Texts are split into words again in each round, so that only a share of all entries is on
disk at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresko.llm.byte_text import hash_spans, lower_ascii, mix, slices, text_bytes, word_spans
from adresko.session import passing_steps, written

Step = Callable[[DataFrame, str], DataFrame]

#: Parts of the hash range (a power of two), for words and again for pairs. One task holds the entries of a part at a time.
PARTS = 1 << 10
#: Rounds of each step: more need less disk, but split the texts into words more often.
ROUNDS = 3
#: Entries of a part in one row of the stored counts.
ROW_ENTRIES = 1 << 20
#: Weights of word pairs, single words and the even spread in a word's probability.
PAIR_WEIGHT, WORD_WEIGHT, EVEN_WEIGHT = 0.5, 0.45, 0.05

_EDGES = np.arange(PARTS, dtype=np.uint64) * np.uint64((1 << 64) // PARTS)
_COUNTS = "part int, hashes array<long>, target array<long>, background array<long>"


def _entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of every word, hash of every word with the one before it, whether that is in the same text, first word of each text)."""
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    before = np.concatenate([words[:1], words[:-1]])
    follows = np.ones(len(words), bool)
    follows[first[:-1][first[:-1] < len(words)]] = False
    return words, mix(before * np.uint64(0x9E3779B97F4A7C15) + mix(words)), follows, first


def _due(hashes: np.ndarray, turn: int) -> np.ndarray:
    """The hashes whose part has its turn in this round."""
    return (hashes >> np.uint64(65 - PARTS.bit_length())).astype(np.uint16) % ROUNDS == turn


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as lists; ``ends`` begins with 0."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _dealt(first_part: int, hashes: np.ndarray, **counts: np.ndarray) -> pa.RecordBatch:
    """One row for each part that the sorted hashes touch."""
    cuts = np.append(np.searchsorted(hashes, _EDGES), len(hashes))
    parts = np.flatnonzero(np.diff(cuts))
    ends = np.append(cuts[parts], len(hashes))
    return pa.RecordBatch.from_pydict({"part": pa.array(parts + first_part, pa.int32()), "hashes": _lists(ends, hashes), **{k: _lists(ends, v) for k, v in counts.items()}})


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """The values of all lists of a column, end to end."""
    chunks = [c.flatten().to_numpy() for c in table.column(column).chunks]
    return np.concatenate(chunks) if chunks else np.zeros(0, np.int64)


@dataclass(frozen=True)
class Models:
    """Counts of both models for the parts of each round, their words in all (target, background) and the distinct words."""

    counts: tuple[DataFrame, ...]
    amounts: tuple[int, int]
    vocabulary: int


def train_models(docs: DataFrame) -> Models:
    """Count words and pairs over all of ``docs`` (text and a boolean is_target; null counts as false)."""
    with passing_steps(docs.sparkSession) as step:
        return _train(step(docs.select("text", "is_target"), "texts"), written)


def _train(texts: DataFrame, step: Step) -> Models:
    """The models of a stored table; ``step`` stores their counts."""

    def count(turn: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words, pairs, follows, first = _entries(rows.column("text"))
                chosen = np.repeat(rows.column("is_target").to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
                for part, hashes, here in ((0, words, _due(words, turn)), (PARTS, pairs, _due(pairs, turn) & follows)):
                    found, background = np.unique(hashes[here], return_counts=True)
                    some, times = np.unique(hashes[here & chosen], return_counts=True)
                    target = np.zeros(len(found), np.int64)
                    target[np.searchsorted(found, some)] = times
                    yield _dealt(part, found, target=target, background=background)

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        hashes = _flat(table, "hashes")
        order = np.argsort(hashes.view(np.uint64), kind="stable")
        hashes = hashes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        ends = np.append(np.arange(0, len(starts), ROW_ENTRIES), len(starts))
        sums = {c: _lists(ends, np.add.reduceat(_flat(table, c)[order], starts)) for c in ("target", "background")}
        return pa.table({"part": pa.array([key[0].as_py()] * (len(ends) - 1), pa.int32()), "hashes": _lists(ends, hashes[starts]), **sums})

    rows = texts.select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    counts = []
    for turn in range(ROUNDS):
        found = rows.mapInArrow(lambda batches, turn=turn: count(turn, batches), _COUNTS)
        counts.append(step(found.groupBy("part").applyInArrow(add_up, _COUNTS), "word-counts"))
    total = [F.sum(F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b)) for c in ("target", "background")]
    words = reduce(DataFrame.unionByName, counts).where(F.col("part") < PARTS)
    target, background, vocabulary = words.agg(*total, F.sum(F.size("hashes"))).first()
    return Models(tuple(counts), (target or 0, background or 0), vocabulary or 0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Runs of rows, numbered alike in every scan of the same stored table."""
    first = TaskContext.get().partitionId() << 32
    yield from enumerate((rows for batch in batches for rows in slices(batch, "text")), first)


def _look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """The counts of one part's asked hashes, in their order; 0 for what the models have not seen."""
    hashes, known = _flat(asked, "hashes").view(np.uint64), _flat(counts, "hashes").view(np.uint64)
    order = np.argsort(known)
    at = np.searchsorted(known, hashes, sorter=order)
    at = order[np.minimum(at, len(known) - 1)] if len(known) else at
    seen = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(asked.column("hashes")).to_numpy())])
    found = {}
    for c in ("target", "background"):
        values = np.zeros(len(hashes), np.int64)
        values[seen] = _flat(counts, c)[at[seen]]
        found[c] = _lists(ends, values)
    return pa.table({"block": asked.column("block"), "part": asked.column("part"), **found})


def score_documents(docs: DataFrame, models: Models) -> DataFrame:
    """doc_id, n_words, target_loss, background_loss and score, the mean difference in bits.

    A text without words, null included, has null losses and a null score. Rows that share
    a doc_id are scored one by one; other columns are not read.
    """
    with passing_steps(docs.sparkSession) as step:
        return _score(step(docs.select("doc_id", "text"), "texts"), models, step)


def score_by_target(docs: DataFrame) -> DataFrame:
    """The scores of ``docs`` under models that learn from the same documents.

    As ``train_models`` and then ``score_documents``, but the texts are stored only once and
    the models are not kept.
    """
    with passing_steps(docs.sparkSession) as step:
        texts = step(docs.select("doc_id", "text", "is_target"), "texts")
        return _score(texts.select("doc_id", "text"), _train(texts, step), step)


def _score(texts: DataFrame, models: Models, step: Step) -> DataFrame:
    """The scores of a stored table of doc_id and text; ``step`` stores what only this needs."""
    amounts, even = models.amounts, EVEN_WEIGHT / (models.vocabulary + 1)  # one more for all unknown words
    kind = texts.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double"

    def ask(turn: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _blocks(batches):
            words, pairs, follows, _ = _entries(rows.column("text"))
            for part, hashes in ((0, words[_due(words, turn)]), (PARTS, pairs[_due(pairs, turn) & follows])):
                asked = _dealt(part, np.unique(hashes))
                yield asked.append_column("block", pa.array(np.full(len(asked), block)))

    def number(turn: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _blocks(batches):
            if (block + (block >> 32)) % ROUNDS == turn:
                yield rows.append_column("block", pa.array(np.full(len(rows), block)))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows = texts.combine_chunks()
        words, pairs, follows, first = _entries(pa.concat_arrays(rows.column("text").chunks))
        distinct, word_at = np.unique(words, return_inverse=True)
        distinct_pairs, pair_at = np.unique(pairs[follows], return_inverse=True)
        answers = answers.sort_by("part")
        means, size = [], np.diff(first)
        for c, amount in zip(("target", "background"), amounts, strict=True):
            counts = _flat(answers, c)
            if len(counts) != len(distinct) + len(distinct_pairs):
                raise RuntimeError("the stored texts changed while they were scored")
            word = counts[: len(distinct)][word_at]
            single = WORD_WEIGHT * word / max(amount, 1) + even
            known, pair = np.zeros(len(words)), np.zeros(len(words))
            known[1:] = word[:-1]
            known[~follows] = 0
            pair[follows] = counts[len(distinct) :][pair_at]
            # After an unknown word, or at the start, the pair's weight goes to the single word.
            loss = -np.log2(np.where(known > 0, PAIR_WEIGHT * pair / np.maximum(known, 1) + single, single / (1 - PAIR_WEIGHT)))
            so_far = np.concatenate([[0], np.cumsum(loss)])
            means.append((so_far[first[1:]] - so_far[first[:-1]]) / np.maximum(size, 1))
        none = size == 0
        values = [pa.array(m, mask=none) for m in (*means, means[0] - means[1])]
        return pa.table([rows.column("doc_id"), pa.array(size), *values], ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    answers = []
    for turn, counts in enumerate(models.counts):
        asked = texts.mapInArrow(lambda batches, turn=turn: ask(turn, batches), "part int, hashes array<long>, block long")
        found = asked.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(_look_up, "block long, part int, target array<long>, background array<long>")
        answers.append(step(found, "counts-of-blocks"))
    known = reduce(DataFrame.unionByName, answers)
    scores = []
    for turn in range(ROUNDS):
        numbered = texts.mapInArrow(lambda batches, turn=turn: number(turn, batches), f"doc_id {kind}, text string, block long")
        due = known.where((F.col("block") + F.shiftright("block", 32)) % ROUNDS == turn)
        scores.append(written(numbered.groupBy("block").cogroup(due.groupBy("block")).applyInArrow(score, result), "scores"))
    return reduce(DataFrame.unionByName, scores)
