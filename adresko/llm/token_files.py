"""Token ids of a corpus as compact binary shards, in document order.

Documents are range-partitioned by id, tokenised and packed with the word-aligned coding
of ``simple8b``. A shard is one partition: a Parquet file whose rows are segments of a few
million ids. A segment holds its packed words, the first word of every block, and the id
and length of each document, so a reader can decode any block on its own. The position of
a segment within its shard is stored too; only one total per shard remains to be summed
to place every document in the whole corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresko.llm import simple8b
from adresko.llm.byte_text import blank, lower_ascii, slices, text_bytes

END_ID = 1
SEGMENT_BYTES = 4 << 20
SEGMENT_SCHEMA = (
    "shard int, segment int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "words binary, blocks binary"
)
_CACHED_PIECES = 400_000


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file that drops white space and ignores case.

    Such a tokenizer never joins characters across white space, nor an ASCII letter with
    the punctuation after it. So texts are cut there, each distinct piece is encoded once,
    and the ids are put together again: the same ids as for whole texts, without encoding
    common words over and over. Texts that may hold a special token's string are encoded
    whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of short pieces; plain words skip the splitting and normalising, which leave them as they are."""
        words = [p.strip(" \t\n\v\f\r") for p in pieces]
        plain = [w.isascii() and w.isalpha() for w in words]
        others = iter(self._encode([w for w, is_plain in zip(words, plain, strict=True) if not is_plain]))
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(w)] if is_plain else next(others) for w, is_plain in zip(words, plain, strict=True)]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, number of ids of each text)."""
        data, offsets = text_bytes(column)
        if len(self.known) > _CACHED_PIECES:
            self._forget()
        whole = np.zeros(len(column), bool)
        marks = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124)) if len(data) else data  # "<|"
        whole[np.searchsorted(offsets, marks, "right") - 1] = True
        low = lower_ascii(data)
        gap, letter = blank(low), (low >= 97) & (low <= 122)
        mark = (low < 128) & ~letter & ~gap & ~((low >= 48) & (low <= 57))
        first = np.zeros(len(data), bool)
        first[1:] = (gap[:-1] & ~gap[1:]) | (letter[:-1] & mark[1:])
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(low)).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self.known]
        if new:
            found = self._encode_pieces(new)
            self.known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new)), strict=True))
            ends = self.ends[-1] + np.cumsum([len(x) for x in found])
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
            self.ends = np.concatenate([self.ends, ends])
        slot = np.array([self.known[p] for p in distinct], np.int64)[pieces.indices.to_numpy(zero_copy_only=False)] if len(starts) else starts
        begin, count = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        at = before[np.searchsorted(starts, offsets)]
        if whole.any():
            parts = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
            rows = np.flatnonzero(whole)
            for row, x in zip(rows, self._encode(column.take(pa.array(rows)).to_pylist()), strict=True):
                parts[row] = np.array(x, np.uint32)
            return np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, np.diff(at)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, which later tasks find with its known pieces."""
    return PieceEncoder(path)


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the token ids of ``docs`` (doc_id, text) under ``path``, ascending by doc_id.

    Every document ends with the id 1, so a null or empty text gives that id alone. Rows
    that share a doc_id are all written, ordered by text. A null doc_id comes first. An
    empty table gives no segments. Other columns are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_encoder(tokenizer_file)
        shard, segment, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for rows in slices(batch, "text", SEGMENT_BYTES):
                ids, lengths = encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(lengths), END_ID)
                words, blocks = simple8b.encode(ids)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([shard], pa.int32()),
                        "segment": pa.array([segment], pa.int32()),
                        "shard_start": [start],
                        "n_ids": [len(ids)],
                        "doc_ids": pa.array([rows.column("doc_id")], pa.list_(pa.int64())),
                        "lengths": pa.array([lengths + 1], pa.list_(pa.int64())),
                        "words": [words.astype("<u8").tobytes()],
                        "blocks": [blocks.astype("<i4").tobytes()],
                    }
                )
                segment, start = segment + 1, start + len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(pack, SEGMENT_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards: doc_id, start (ids of all documents before it), n_tokens, ids (binary).

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = segments.groupBy("shard").agg(F.sum("n_ids").alias("total"))  # one row for each file
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, blocks = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["blocks"], "<i4")
                raw = simple8b.decode(words, blocks, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": row["begin"] + row["shard_start"] + begins,
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids": pa.array([raw[4 * a : 4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary()),
                    }
                )

    return segments.join(F.broadcast(begins), "shard").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_summary(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the checksum of each document's ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


