"""Align the tokens of two tokenizers and count which of their tokens go together.

Both tokenizers split the same bytes, so their tokens can be compared by where they end.
Offsets at which a token of each ends cut a text into groups, the smallest stretches that
both cover with whole tokens. The shorter list of ends drives the search: each end is
looked for in the longer list by steps that double, then by halving the last step. The
common ends give the groups, and their places in both lists the tokens in each group.

Tokens of the same group are linked. For every linked pair of ids the documents that hold
it are counted over the whole corpus. Documents are taken in blocks: a block asks once for
each distinct pair, so a pair that every document has is one row for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresko.llm.byte_bpe import PieceCache, byte_bpe, distinct_pieces, piece_starts
from adresko.llm.byte_text import slices, text_bytes
from adresko.session import rows_at_once, written

#: Text that is aligned in one step, and whose pairs are counted as one block.
SLICE_BYTES = 3 << 19
#: Blocks that a task holds at once when it reads them. Each takes several megabytes.
BLOCKS_AT_ONCE = 8
#: Parquet looks at the size of its buffers only after 100 rows, unless told to do so after fewer.
_BLOCK_PAGES = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": str(BLOCKS_AT_ONCE), "parquet.page.row.count.limit": str(BLOCKS_AT_ONCE)}
#: Links of a group up to which they are listed one by one; in larger groups equal ids are counted first.
LISTED_LINKS = 1 << 10
#: Ids of the second tokenizer are below this, those of the first below 2**16, so a pair is one integer.
SECOND_IDS = 1 << 15

#: What a block knows of its documents: sizes, where their linked pairs end, each pair's place
#: among the distinct ones and how often it is linked; and the distinct pairs with their documents.
_NUMBERS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "ends": "int", "at": "int", "times": "long", "pairs": "int", "docs": "long"}


def token_ends(ids: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes from the first one."""
    return np.cumsum(length[ids])


def gallop(wanted: np.ndarray, ends: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each wanted end, the first place from ``begin`` on whose end is not smaller.

    ``ends`` is ascending and its last value is not below any wanted one.
    """
    low, high, step = begin.copy(), begin.copy(), 1
    short = np.flatnonzero(ends[high] < wanted)
    while len(short):
        low[short] = high[short] + 1
        high[short] = np.minimum(high[short] + step, len(ends) - 1)
        short, step = short[ends[high[short]] < wanted[short]], 2 * step
    wide = np.flatnonzero(low < high)
    while len(wide):
        middle = (low[wide] + high[wide]) >> 1
        right = ends[middle] < wanted[wide]
        low[wide[right]], high[wide[~right]] = middle[right] + 1, middle[~right]
        wide = wide[low[wide] < high[wide]]
    return low


def common_ends(first: np.ndarray, second: np.ndarray, first_at: np.ndarray, second_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both lists of ends that they share.

    ``first_at`` and ``second_at`` say where each piece of text that both split on its own
    begins in the lists, and have the lists' lengths at their ends. No search leaves its piece.
    """
    if len(first) > len(second):
        return common_ends(second, first, second_at, first_at)[::-1]
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = gallop(first, second, np.repeat(second_at[:-1], np.diff(first_at)))
    shared = np.flatnonzero(second[found] == first)
    return shared, found[shared]


class _Pair:
    """Both tokenizers of a Python worker, with the pieces it knows."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        bpe, model = byte_bpe(byte_file), SentencePieceProcessor(model_file=piece_file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        said = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        if len(said) > SECOND_IDS or len(bpe.token_bytes) > 1 << 16:
            raise ValueError("a vocabulary is too large for pairs of ids to fit into one integer")
        self.lengths = np.array([len(t) for t in bpe.token_bytes]), np.array([len(t) for t in said])

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            # Every piece begins with the space that the model adds. One it alters has no ids.
            found = [ids if b"".join([said[i] for i in ids]) == p.encode() else [] for p, ids in zip(pieces, model.encode([p[1:] for p in pieces], num_threads=1), strict=True)]
            return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

        self.first, self.second = PieceCache(bpe.encode_pieces), PieceCache(encode)


@lru_cache(maxsize=1)
def _pair(byte_file: str, piece_file: str) -> _Pair:
    return _Pair(byte_file, piece_file)


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values``; ``ends`` begins with 0."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; ``ends`` begins with 0."""
    return np.diff(np.append(0, np.cumsum(values))[ends])


def _align(byte_file: str, piece_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = _pair(byte_file, piece_file)
    for batch in batches:
        for rows in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(rows.column("text"))
            data, offsets = np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets))
            starts = piece_starts(data, offsets)
            piece_text = np.searchsorted(offsets, starts, "right") - 1
            distinct, pieces = distinct_pieces(data, starts)
            (a, a_count), (b, b_count) = pair.first(distinct, pieces), pair.second(distinct, pieces)
            usable = np.diff(offsets) > 1
            usable[piece_text[(a_count == 0) | (b_count == 0)]] = False
            kept = usable[piece_text]
            a, b = a[np.repeat(kept, a_count)], b[np.repeat(kept, b_count)]
            at = np.searchsorted(piece_text, np.arange(len(offsets)))
            a_pieces, b_pieces = (np.append(0, np.cumsum(np.where(kept, n, 0))) for n in (a_count, b_count))
            in_a, in_b = common_ends(token_ends(a, pair.lengths[0]), token_ends(b, pair.lengths[1]), a_pieces, b_pieces)
            a_at, b_at = a_pieces[at], b_pieces[at]
            groups = np.searchsorted(in_a, a_at)
            size = np.diff(groups)
            lists = [_lists(a_at, a), _lists(b_at, b)]
            lists += [_lists(groups, (x + 1 - np.repeat(begin[:-1], size)).astype(np.int32)) for x, begin in ((in_a, a_at), (in_b, b_at))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *lists], ["doc_id", "a", "b", "a_ends", "b_ends"])


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """doc_id, the token ids ``a`` and ``b`` of a space and the text, and their groups.

    ``a`` comes from a byte-level BPE file and ``b`` from a SentencePiece model that adds
    the space itself. ``a_ends`` and ``b_ends`` hold, for each group, the number of tokens
    up to its end. All four are empty for a null or empty text and for one whose characters
    a tokenizer alters. Strings of special tokens are plain text. Rows are independent, so
    repeated and null doc_ids stay as they are; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, a array<int>, b array<int>, a_ends array<int>, b_ends array<int>"
    return docs.select("doc_id", "text").mapInArrow(partial(_align, byte_file, piece_file), schema)


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` values of each."""
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _linked(text: np.ndarray, a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text and pair as one integer, times) of all links; groups come with their text and sizes."""
    a_first, b_first, links = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size, a_size * b_size
    some = np.flatnonzero(links <= LISTED_LINKS)
    place = _spread(np.zeros(len(some), np.int64), links[some])
    b_in, a_in = place % np.repeat(b_size[some], links[some]), place // np.repeat(b_size[some], links[some])
    pair = a[np.repeat(a_first[some], links[some]) + a_in].astype(np.int64) * SECOND_IDS + b[np.repeat(b_first[some], links[some]) + b_in]
    keys, times = [np.repeat(text[some], links[some]) << 31 | pair], [np.ones(len(pair), np.int64)]
    for g in np.flatnonzero(links > LISTED_LINKS):
        (x, n), (y, m) = (np.unique(v[k : k + size], return_counts=True) for v, k, size in ((a, a_first[g], a_size[g]), (b, b_first[g], b_size[g])))
        keys.append(text[g] << 31 | np.add.outer(x.astype(np.int64) * SECOND_IDS, y).ravel())
        times.append(np.outer(n, m).ravel())
    key, time = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(key)
    key, time = key[order], time[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(time, first) if len(first) else time


@lru_cache(maxsize=1)
def _written_ids() -> list[str]:
    """Every id as text with what can follow it: first all with a comma, then with each other mark."""
    return [f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(1 << 16)]


def _digests(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, groups: np.ndarray) -> list[str]:
    """For each text the SHA-256 of its groups, written like ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    written_id = _written_ids().__getitem__
    out = np.empty(len(a) + len(b), np.int32)
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    out[np.arange(len(a)) + np.repeat(b_end - b_size, a_size)] = a
    out[np.arange(len(b)) + np.repeat(a_end, b_size)] = b
    ends = a_end + b_end
    out[ends - b_size - 1] += 1 << 16
    out[ends - 1] += 2 << 16
    out[ends[groups[1:][np.diff(groups) > 0] - 1] - 1] += 1 << 16
    at = np.append(0, ends)[groups]
    return [hashlib.sha256("".join(map(written_id, out[i:j].tolist())).encode()).hexdigest() if i < j else "" for i, j in zip(at[:-1], at[1:], strict=True)]


def _blocks(byte_file: str, piece_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of documents: what is known of each, and its distinct pairs."""
    for number, rows in enumerate(_align(byte_file, piece_file, batches), TaskContext.get().partitionId() << 32):
        a, b, a_ends, b_ends = (rows.column(c).flatten().to_numpy() for c in ("a", "b", "a_ends", "b_ends"))
        n_a, n_b, n_groups = (np.diff(rows.column(c).offsets.to_numpy()).astype(np.int64) for c in ("a", "b", "a_ends"))
        groups = np.append(0, np.cumsum(n_groups))
        first = np.zeros(len(a_ends), bool)
        first[groups[:-1][n_groups > 0]] = True
        a_size, b_size = (np.where(first, x, np.diff(x, prepend=0)).astype(np.int64) for x in (a_ends, b_ends))
        key, times = _linked(np.repeat(np.arange(len(rows)), n_groups), a, b, a_size, b_size)
        pairs, at = np.unique(key & ((1 << 31) - 1), return_inverse=True)
        each = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": _sums(a_size * b_size, groups)}
        each |= {"ends": np.searchsorted(key >> 31, np.arange(len(rows)), "right"), "at": at, "times": times, "pairs": pairs, "docs": np.bincount(at, minlength=len(pairs))}
        columns = {
            "block": [number],
            "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("doc_id")),
            "digests": pa.array([_digests(a, b, a_size, b_size, groups)], pa.list_(pa.string())),
            **{name: _lists(np.array([0, len(each[name])]), each[name].astype(np.int32 if kind == "int" else np.int64)) for name, kind in _NUMBERS.items()},
        }
        yield pa.RecordBatch.from_pydict(columns)
        # Arrow keeps what it no longer needs; over many blocks that adds up.
        pa.default_memory_pool().release_unused()


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of the blocks, with the counts of its links."""
    for batch in batches:
        for k in range(len(batch)):
            row = {c: batch.column(c)[k].values for c in batch.schema.names if c != "block"}
            ends, at, times = (np.append(0, row["ends"].to_numpy()), row["at"].to_numpy(), row["times"].to_numpy())
            count, best = (row["answers"].field(c).to_numpy(zero_copy_only=False)[at] if len(at) else at for c in ("count", "best"))
            names = ["n_a", "n_b", "n_groups", "n_links"]
            columns = [row["doc_ids"], *(row[c] for c in names), pa.array(_sums(times * best, ends), pa.int64()), pa.array(_sums(times * count, ends), pa.int64()), row["digests"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, "n_best", "count_sum", "groups_sha256"])


def link_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """What the tokens of each document are linked with, judged by the whole corpus.

    The texts of ``docs`` are aligned as by ``align_texts``. For each row: doc_id, n_a, n_b
    and n_groups; n_links, the pairs of tokens that share a group; n_best, those of them
    whose ids are linked in as many documents as the first id is with any other; count_sum,
    the documents of all links added up; and groups_sha256, a digest of the groups. A
    document is a row, also where rows share a doc_id. Without tokens everything is 0 and
    the digest is empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} array<{t}>" for c, t in _NUMBERS.items())
    schema = f"block long, doc_ids array<{kind}>, digests array<string>, {numbers}"
    blocks = written(docs.select("doc_id", "text").mapInArrow(partial(_blocks, byte_file, piece_file), schema), "token-links", _BLOCK_PAGES)
    with rows_at_once(docs.sparkSession, BLOCKS_AT_ONCE):
        held = blocks.select(F.inline(F.arrays_zip("pairs", "docs"))).groupBy("pairs").agg(F.sum("docs").alias("count"))
        held = written(held.withColumn("first", F.shiftright("pairs", 15)), "pair-counts")
        top = held.groupBy("first").agg(F.max("count").alias("top"))
        judged = held.join(top, "first").select("pairs", "count", (F.col("count") == F.col("top")).alias("best"))
        asked = blocks.select("block", F.posexplode("pairs").alias("place", "pairs")).join(judged, "pairs")
        answers = asked.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("answers"))
        no_answers = F.array().cast(answers.schema["answers"].dataType)
        rows = blocks.drop("pairs", "docs").join(answers, "block", "left").withColumn("answers", F.coalesce("answers", no_answers))
        linked = rows.mapInArrow(_judge, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
        return written(linked, "linked-tokens")
