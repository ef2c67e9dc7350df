"""Simple-8b coding: as many small numbers in each 64-bit word as fit.

The top 4 bits of a word select how many numbers it holds and how wide they
are; the rest holds the numbers, the first in the lowest bits.  Numbers are
coded in blocks of ``BLOCK``, so that a reader can start at any block and
decode all of its words at once.  A number of more than 60 bits is escaped:
its word holds a place in a list of raw values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
#: Selector: (numbers in a word, bits of each); the last one marks an escape.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
           (3, 20), (2, 30), (1, 60), (1, 60)]
HELD = np.array([n for n, _ in LAYOUTS] + [0], np.int64)
ESCAPE = len(LAYOUTS) - 1


def _narrowest(numbers: np.ndarray) -> np.ndarray:
    """The last selector whose numbers are too narrow, plus one."""
    limits = np.array([1 << bits for _, bits in LAYOUTS[:-1]], np.uint64)
    return np.searchsorted(limits, numbers, side="right").astype(np.uint8)


#: The same for small numbers, looked up.
NARROWEST = _narrowest(np.arange(1 << 16, dtype=np.uint64))


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, words in each block, escaped values)`` for unsigned ``numbers``."""
    if not len(numbers):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    blocks = -(-len(numbers) // BLOCK)
    values = np.zeros((blocks, BLOCK), np.uint64)
    values.reshape(-1)[:len(numbers)] = numbers
    values = np.pad(values, ((0, 0), (0, HELD[0])))  # a block's last word may reach beyond it
    flat = values.reshape(-1)
    need = NARROWEST[flat] if flat.max() < len(NARROWEST) else _narrowest(flat)
    # The first layout for which all numbers that the word would take are narrow enough.
    best = np.full(len(need), ESCAPE, np.uint8)
    spans = {1: need}  # by count, the width that this many numbers from here on need
    for count, part in ((2, 1), (3, 2), (4, 2), (5, 3), (6, 3), (7, 4), (8, 4), (10, 5), (12, 6), (15, 8), (20, 10),
                        (30, 15), (60, 30)):
        rest = spans[count - part][part:]
        spans[count] = np.maximum(spans[part][:len(rest)], rest)
    for selector in range(ESCAPE - 1, -1, -1):
        fits = spans[LAYOUTS[selector][0]] <= selector
        np.putmask(best[:len(fits)], fits, selector)
    width = values.shape[1]
    at, row, places = np.zeros(blocks, np.int64), np.arange(blocks), []
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(numbers) - BLOCK * (blocks - 1)
    while len(row):  # one word of every unfinished block at a time
        place = row * width + at
        places.append(place)
        at = at + HELD[best[place]]
        open_still = at < sizes[row]
        row, at = row[open_still], at[open_still]
    starts = np.sort(np.concatenate(places))
    selectors = best[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(LAYOUTS[:-1]):
        chosen = np.flatnonzero(selectors == selector)
        for k in range(count if len(chosen) else 0):
            words[chosen] |= flat[starts[chosen] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.bincount(starts // width, minlength=blocks), flat[starts[escaped]]


def decode(words: np.ndarray, per_block: np.ndarray, total: int, escapes: np.ndarray) -> np.ndarray:
    """The ``total`` numbers of whole blocks, of which only the last may be short."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    held = HELD[selectors].copy()
    last = np.cumsum(per_block) - 1
    sizes = np.full(len(per_block), BLOCK)
    sizes[-1:] = total - BLOCK * (len(per_block) - 1)
    held[last] -= np.add.reduceat(held, last - per_block + 1) - sizes if len(last) else 0
    starts = np.cumsum(held) - held
    out = np.zeros(total, np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        chosen = np.flatnonzero(selectors == selector)
        for k in range(count if len(chosen) else 0):
            chosen = chosen[held[chosen] > k]
            out[starts[chosen] + k] = (words[chosen] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero(selectors == ESCAPE)
    out[starts[escaped]] = escapes[out[starts[escaped]].astype(np.int64)]
    return out
