"""Word-aligned integer coding: each 64-bit word holds as many values as fit at one width.

The top four bits of a word are its selector, the other 60 hold the values, first value
in the lowest bits. Values are coded in blocks of ``BLOCK``; the word at which each block
starts is known, so all blocks are packed and unpacked together, column by column, rather
than one value at a time. A value too wide for any shared word takes an escape word of
its own, so a rare large id does not widen its neighbours.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
# Selector -> values in a word, at 60 // count bits each. Selector 13 is the escape word.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, blocks): the packed words, and the index of each block's first word.

    Raises ValueError for a value of more than 60 bits.
    """
    values = np.ascontiguousarray(values, np.uint64)
    if len(values) and int(values.max()) >> 60:
        raise ValueError("values must be below 2**60")
    n_blocks = -(-len(values) // BLOCK)
    padded = np.zeros(n_blocks * BLOCK, np.uint64)
    padded[: len(values)] = values
    table = np.zeros((n_blocks, BLOCK + COUNTS[0]), np.uint64)  # room for a word that runs past its block
    table[:, :BLOCK] = padded.reshape(n_blocks, BLOCK)
    small = np.minimum(table, np.uint64((1 << 31) - 1)).astype(np.int32)  # no shared word holds more than 30 bits
    selector = np.full((n_blocks, BLOCK), len(COUNTS) - 1, np.uint8)
    for s in range(len(COUNTS) - 2, -1, -1):  # a denser selector that fits replaces a wider one
        fits, span = small < 1 << int(WIDTHS[s]), 1
        while span < COUNTS[s]:  # doubling: both halves of the run must fit
            step = min(span, COUNTS[s] - span)
            fits, span = fits[:, : fits.shape[1] - step] & fits[:, step:], span + step
        fits = fits[:, :BLOCK]
        if not fits.any():
            break  # denser ones fit nowhere either
        selector[fits] = s
    at = np.zeros(n_blocks, np.int64)
    live = np.arange(n_blocks)
    taken: list[tuple[np.ndarray, np.ndarray]] = []
    while len(live):
        taken.append((live, at[live]))
        at[live] += COUNTS[selector[live, at[live]]]
        live = live[at[live] < BLOCK]
    if not taken:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    block = np.concatenate([b for b, _ in taken])
    start = np.concatenate([p for _, p in taken])
    order = np.argsort(block, kind="stable")
    block, start = block[order], start[order]
    chosen = selector[block, start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    flat, base = table.reshape(-1), block * table.shape[1] + start
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s]):
            words[mine] |= flat[base[mine] + k] << np.uint64(k * WIDTHS[s])
    return words, np.searchsorted(block, np.arange(n_blocks)).astype(np.int32)


def decode(words: np.ndarray, blocks: np.ndarray, n_values: int) -> np.ndarray:
    """The ``n_values`` values that ``encode`` packed into ``words``."""
    out = np.zeros(len(blocks) * BLOCK + COUNTS[0], np.uint64)
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    before = np.concatenate([[0], np.cumsum(counts)])[:-1]
    block = np.searchsorted(blocks, np.arange(len(words)), "right") - 1
    place = before - before[blocks][block] + block * BLOCK if len(words) else before
    room = (block + 1) * BLOCK
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            kept = mine[place[mine] + k < room[mine]]
            out[place[kept] + k] = words[kept] >> np.uint64(k * WIDTHS[s]) & mask
    return out[:n_values]
