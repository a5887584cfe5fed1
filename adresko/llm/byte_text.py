"""Vectorised access to the words of Arrow text columns, as positions in their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that one vectorised step works on; its arrays take about 40 times as much.
STEP_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.full(STEP_BYTES, _BASE, np.uint64).cumprod()
_INVERSE = np.full(STEP_BYTES, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64).cumprod()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offset of each text (one more at the end).

    A null is an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(column) and data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def slices(batch: pa.RecordBatch, column: str, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text; a longer text is a run of its own."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, everything else as it is."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def blank(data: np.ndarray) -> np.ndarray:
    """True for the ASCII white space that separates words: space and the characters 9 to 13."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more at the end)."""
    inside = ~blank(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.r_[False, inside[:-1]] if len(data) else inside
    after = np.r_[inside[1:], False] if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; the spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + STEP_BYTES - 1, "right"))
        if j <= i:  # one span longer than a step: fold the hashes of its pieces
            cuts = np.arange(first, ends[i], STEP_BYTES // 2)
            parts = hash_spans(data, cuts, np.append(cuts[1:], ends[i]))
            out[i] = mix(np.bitwise_xor.reduce(mix(parts + np.arange(len(parts), dtype=np.uint64) * _BASE))[None])[0]
            i += 1
            continue
        piece = data[first : ends[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * _POWERS[: len(piece)], dtype=np.uint64)])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[e] - sums[s]) * _INVERSE[s] + (e - s).astype(np.uint64))
        i = j
    return out
