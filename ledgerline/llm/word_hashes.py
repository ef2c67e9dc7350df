"""Words of texts, and runs of words, as 64-bit numbers."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

#: Words known at a time; the memory of a Python worker bounds it.
MOST_WORDS = 300_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The hash of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of_texts(self, texts: list[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in a row, and the number of words of each text.

        Words are split at ASCII white space; ``lower`` folds A-Z.
        """
        if len(self) > MOST_WORDS:
            self.clear()
        words = [((t or b"").lower() if lower else t or b"").split() for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        return np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.uint64, counts.sum()), counts


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping that spreads every bit over the whole number."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive numbers, by where they start."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * MIX + hashes[k:k + count]
    return scramble(out)


def window_starts(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows inside one text start in the row of all words, and their texts."""
    inside = np.maximum(counts - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), inside)
    first = np.cumsum(counts) - counts
    return np.arange(len(text)) - np.repeat(np.cumsum(inside) - inside, inside) + first[text], text
