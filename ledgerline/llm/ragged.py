"""What was worked out for each distinct word, as rows of numbers, looked up for whole texts."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np

#: Words, and numbers for them, known at a time; the memory of a Python worker bounds both.
MOST_WORDS = 400_000
MOST_VALUES = 8_000_000


class Ragged:
    """Rows of numbers of different lengths, one after the other."""

    def __init__(self, kind: str):
        self.values, self.ends = array(kind), array("q", [0])

    def extend(self, values: np.ndarray, lengths: Sequence[int]) -> None:
        """Add rows that lie one after the other in ``values``."""
        start = len(self.values)
        self.values.frombytes(values.astype(self.values.typecode).tobytes())
        self.ends.frombytes((start + np.cumsum(lengths, dtype=np.int64)).tobytes())

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``rows`` in a row, and where each of them ends."""
        ends = np.array(self.ends, np.int64)
        lengths = (ends[1:] - ends[:-1])[rows]
        after = np.cumsum(lengths)
        source = np.repeat(ends[rows] - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)
        return np.array(self.values)[source], after


def at_ends(after: np.ndarray, counts: Sequence[int]) -> np.ndarray:
    """Running totals at the end of each text, from those at the end of each word; 0 comes first."""
    return np.concatenate(([0], after))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
