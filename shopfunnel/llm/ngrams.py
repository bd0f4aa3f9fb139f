"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MULTIPLIER, MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)


class Characters:
    """The lower-cased characters of some texts in one array, with blanks round each text.

    The blanks mark the start and end of a text and keep n-grams from running into the next.
    """

    def __init__(self, texts: list[bytes], longest: int):
        lowered = [t.decode("utf-8", "replace").lower() for t in texts]
        gap = " " * longest
        joined = gap + gap.join(lowered) + gap
        self.codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        lengths = np.array([len(t) for t in lowered], np.int64)
        #: Each text owns the n-grams that start in it or at the blank before it.
        self.starts = longest - 1 + np.concatenate([[0], np.cumsum(lengths + longest)[:-1]]).astype(np.int64)
        ends = self.starts + 1 + lengths
        #: Places between texts, where an n-gram would hold the start of the next text.
        self.between = (ends[:-1, None] + np.arange(longest - 1)).reshape(-1)

    def buckets(self, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
        """For each order, the bucket of the n-gram that starts at each place; 0 between texts."""
        places = len(self.codes) - max(orders)
        h = np.zeros(places, np.uint32)
        for n in range(1, max(orders) + 1):
            h = h * MULTIPLIER + self.codes[n - 1 : n - 1 + places]
            if n in orders:
                mixed = (h + np.uint32(n)) * MIX
                found = (mixed ^ (mixed >> np.uint32(15))) * MIX >> np.uint32(32 - bits)
                found[self.between] = 0
                yield found

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The text that owns each place."""
        return np.searchsorted(self.starts, places, side="right") - 1
