"""Byte-level BPE: texts to token ids and back, with a segment tree over the pairs of a word.

A word starts as its bytes. The merge that applies next is the known pair of neighbours
with the lowest rank, the leftmost of equal ones. A segment tree over the ranks of all
pairs has it at the root: going down finds the place, and after the merge three leaves
change, each with the nodes above it. So a word of very many characters takes
``n log n`` steps rather than one scan for each merge.

A corpus repeats its words, so texts are cut where no word can continue, each distinct
piece is encoded once, and the ids are put together again. The trees of many short words
are worked on side by side, one merge in each word at a time; a long word has a tree of
its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from adresko.llm.byte_text import slices, text_bytes

#: What the tokenizer takes as one word.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SLICE_BYTES = 1 << 20
#: Bytes of distinct pieces that a Python worker remembers; with their bookkeeping they take about 30 times as much.
CACHED_BYTES = 3 << 20
#: Bytes of a word up to which its tree is merged beside those of other words, and the words in one step.
SHORT_WORD, STEP_WORDS = 64, 1 << 13
_NO_RANK = 1 << 30


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files.

    Printable characters of Latin-1 stand for themselves, the other bytes in order for the
    characters from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class ByteBpe:
    """The vocabulary and merges of a byte-level BPE file in the format of ``tokenizers``.

    Raises ValueError for files with other settings than plain byte-level BPE.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added, before = content["model"], content["added_tokens"], content["pre_tokenizer"]
        if model["type"] != "BPE" or model["ignore_merges"] or content["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        vocabulary, letters = model["vocab"], byte_characters()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.of_byte = np.array([vocabulary[c] for c in letters], np.int32)
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        keys = np.array([self._key(a, b) for a, b in self.rank], np.int64)
        order = np.argsort(keys)
        self.keys, self.key_ranks = np.append(keys[order], 1 << 62), np.append(np.array([*self.rank.values()], np.int32)[order], _NO_RANK)
        self.special = {t["content"].encode(): t["id"] for t in added}
        to_byte = {c: b for b, c in enumerate(letters)}
        token = {i: bytes(to_byte[c] for c in t) for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.token_bytes = [token.get(i, b"") for i in range(max(token) + 1)]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """One number for a pair of ids; that of a missing neighbour, -1, is in no table."""
        return (left + 1) * (1 << 31) + right + 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = self._key(left.astype(np.int64), right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.key_ranks[at], _NO_RANK).astype(np.int32)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The ids of one word after all merges."""
        n, rank, merged = len(ids), self.rank.get, self.merged.tolist()
        leaves = 1 << (n - 1).bit_length()
        tree = [_NO_RANK] * leaves + [rank(pair, _NO_RANK) for pair in zip(ids, ids[1:], strict=False)]
        tree += [_NO_RANK] * (2 * leaves - len(tree))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ids.append(-1)
        while (best := tree[1]) != _NO_RANK:
            node = 1
            while node < leaves:
                node *= 2
                node += tree[node] != best
            left = node - leaves
            right, earlier = after[left], before[left]
            beyond = after[left] = after[right]
            ids[left], ids[right] = merged[best], -1
            if beyond < n:
                before[beyond] = left
            changed = [(right, _NO_RANK), (left, rank((ids[left], ids[beyond]), _NO_RANK))]
            if earlier >= 0:
                changed.append((earlier, rank((ids[earlier], ids[left]), _NO_RANK)))
            for leaf, value in changed:
                node = leaf + leaves
                tree[node] = value
                while node > 1:
                    low, node = min(tree[node], tree[node ^ 1]), node >> 1
                    if tree[node] == low:
                        break
                    tree[node] = low
        return [i for i in ids if i >= 0]

    def _merge_short(self, ids: np.ndarray) -> None:
        """Merge words side by side, in place: one word in each column, -1 after its end and in the last row."""
        leaves, words = ids.shape[0] - 1, ids.shape[1]
        tree = np.full((2 * leaves, words), _NO_RANK, np.int32)
        tree[leaves:] = self._ranks(ids[:-1], ids[1:])
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
        places = np.arange(leaves + 1, dtype=np.int32)[:, None]
        after, before = np.repeat(places + 1, words, 1), np.repeat(places - 1, words, 1)
        word = np.flatnonzero(tree[1] != _NO_RANK)
        while len(word):
            best, node = tree[1, word], np.ones(len(word), np.int64)
            while node[0] < leaves:
                node *= 2
                node += tree[node, word] != best
            left = node - leaves
            right, earlier = after[left, word], before[left, word]
            beyond = after[right, word]
            after[left, word], before[beyond, word] = beyond, left
            made = self.merged[best]
            ids[left, word], ids[right, word] = made, -1
            new = self._ranks(made, ids[beyond, word])
            first = earlier < 0
            changed = [(right, _NO_RANK), (left, new), (np.where(first, left, earlier), np.where(first, new, self._ranks(ids[earlier, word], made)))]
            nodes = [leaf + leaves for leaf, _ in changed]
            for node, (_, value) in zip(nodes, changed, strict=True):
                tree[node, word] = value
            for _ in range(leaves.bit_length() - 1):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[node, word] = np.minimum(tree[2 * node, word], tree[2 * node + 1, word])
            word = word[tree[1, word] != _NO_RANK]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words end to end, number of ids of each)."""
        size = np.array([len(w) for w in words], np.int64)
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        begin = np.cumsum(size) - size
        for i in np.flatnonzero(size > SHORT_WORD):
            found = self._merge_long(ids[begin[i] : begin[i] + size[i]].tolist())
            ids[begin[i] : begin[i] + size[i]] = -1
            ids[begin[i] : begin[i] + len(found)] = found
        leaves = 2
        while leaves <= SHORT_WORD:
            alike = np.flatnonzero((size > leaves // 2) & (size <= leaves))
            for some in np.split(alike, range(STEP_WORDS, len(alike), STEP_WORDS)):
                column = np.repeat(np.arange(len(some)), size[some])
                row = np.arange(len(column)) - np.repeat(np.cumsum(size[some]) - size[some], size[some])
                table = np.full((leaves + 1, len(some)), -1, np.int32)
                table[row, column] = ids[begin[some][column] + row]
                self._merge_short(table)
                ids[begin[some][column] + row] = table[row, column]
            leaves *= 2
        kept = np.append(0, np.cumsum(ids >= 0))
        return ids[ids >= 0], kept[begin + size] - kept[begin]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces end to end, number of ids of each), for texts without special tokens."""
        split = [WORD.findall(p) for p in pieces]
        ids, count = self.encode_words([w.encode() for words in split for w in words])
        ends = np.append(0, np.cumsum(count))[np.append(0, np.cumsum([len(words) for words in split]))]
        return ids, np.diff(ends)


def piece_starts(data: np.ndarray, offsets: np.ndarray, more: np.ndarray | None = None) -> np.ndarray:
    """Where the texts can be cut: at their starts, at ``more``, and before a lone space that leads a word.

    Such a space always begins a word. One before a character that may be white space
    outside ASCII is left alone.
    """
    first = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        lead = (data > 32) & (data != 127) & (data != 0xC2) & ~((data >= 0xE1) & (data <= 0xE3))
        first[1:-2] = (data[:-2] != 32) & (data[1:-1] == 32) & lead[2:]
        first[offsets[1:] - 1] = False  # a space at the end of a text leads nothing
    first[offsets] = True
    if more is not None:
        first[more] = True
    return np.flatnonzero(first[:-1])


class PieceCache:
    """Encodes pieces of text, each distinct one once for as long as it is remembered."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def __call__(self, distinct: list[str], pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces end to end, number of ids of each); ``pieces`` are places in ``distinct``."""
        if self.size > CACHED_BYTES:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            ids, count = self.encode(new)
            self.known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new)), strict=True))
            self.size += sum(map(len, new))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(count)])
            self.ids = np.concatenate([self.ids, ids])
        slot = np.array([self.known[p] for p in distinct], np.int64)[pieces]
        begin, count = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        before = np.cumsum(count) - count
        return self.ids[np.repeat(begin - before, count) + np.arange(count.sum())], count


def distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct pieces between the starts, and the place of each piece among them."""
    bounds = np.append(starts, len(data)).astype(np.int64)
    coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer of this Python worker, read once."""
    return ByteBpe(path)


@lru_cache(maxsize=2)
def _with_special(path: str) -> PieceCache:
    """The pieces this Python worker knows; a special token is a piece of its own."""
    bpe = byte_bpe(path)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [bpe.special.get(p.encode()) for p in pieces]
        ids, count = bpe.encode_pieces(["" if i is not None else p for p, i in zip(pieces, found, strict=True)])
        whole = [k for k, i in enumerate(found) if i is not None]
        ids = np.insert(ids, np.cumsum(count)[whole], [found[k] for k in whole]) if whole else ids
        count[whole] = 1
        return ids, count

    return PieceCache(encode)


def special_places(data: np.ndarray, offsets: np.ndarray, tokens: list[bytes]) -> np.ndarray:
    """Start and end of every special token within one text, leftmost and longest first."""
    if not tokens or not len(data):
        return np.zeros(0, np.int64)
    pattern = re.compile(b"|".join(re.escape(t) for t in sorted(tokens, key=len, reverse=True)))
    raw = data.tobytes()
    return np.array(
        [x for t in np.flatnonzero(np.diff(offsets)) for m in pattern.finditer(raw, offsets[t], offsets[t + 1]) for x in m.span()], np.int64
    )


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ``ids``, the token ids of the whole text, for every row of ``docs``.

    The strings of special tokens become those tokens. A null or empty text has no ids.
    Rows are independent, so repeated and null doc_ids stay as they are; other columns are
    not read. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, tokens = _with_special(tokenizer_file), list(byte_bpe(tokenizer_file).special)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                data, offsets = text_bytes(rows.column("text"))
                starts = piece_starts(data, offsets, special_places(data, offsets, tokens))
                ids, count = cache(*distinct_pieces(data, starts))
                ends = np.append(0, np.cumsum(count))[np.searchsorted(starts, offsets)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of ``tokens`` (doc_id and ids) with ``text``, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD. Null ids, and ids without a token, give
    no text.
    """
    schema = tokens.select("doc_id", "ids").schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_bpe(tokenizer_file).token_bytes
        for batch in batches:
            texts = [b"".join([table[i] for i in ids if 0 <= i < len(table)]).decode("utf-8", "replace") for ids in (x or [] for x in _lists(batch.column("ids")))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, f"doc_id {schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The lists of a column, one at a time."""
    for x in column:
        yield x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else []
