"""A bounded memory of text pieces and their token ids."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import accumulate, chain, count, repeat

import numpy as np

#: Pieces remembered by one worker; the table then starts anew.
REMEMBERED = 1_000_000


class PieceTable:
    """Looks up token ids of pieces, encoding each unseen piece once.

    ``encode_many`` turns a list of pieces into their lists of ids. Forgetting
    pieces costs time, never results.
    """

    def __init__(
        self, encode_many: Callable[[list[str]], Iterable[list[int]]], remembered: int = REMEMBERED
    ) -> None:
        self.encode_many = encode_many
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.flat = array("I")
        self.ends = array("q", [0])

    def ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` in order, and how many each piece has."""
        if len(self.number) > self.remembered:
            self._forget()
        numbers = np.fromiter(map(self.number.get, pieces, repeat(-1)), np.int64, len(pieces))
        unseen = np.flatnonzero(numbers < 0)
        if len(unseen):
            asked = [pieces[i] for i in unseen.tolist()]
            new = list(dict.fromkeys(asked))
            found = list(self.encode_many(new))
            if len(found) != len(new):
                raise ValueError(f"{len(found)} lists of ids for {len(new)} pieces")
            self.number.update(zip(new, count(len(self.ends) - 1)))
            self.flat.extend(chain.from_iterable(found))
            self.ends.extend(accumulate(map(len, found), initial=self.ends.pop()))
            numbers[unseen] = np.fromiter(map(self.number.get, asked), np.int64, len(asked))
        # Views, not copies: the table is far larger than what one call looks up.
        ends = np.frombuffer(self.ends, np.int64)
        first = ends[numbers]
        sizes = ends[numbers + 1] - first
        if not sizes.any():
            return np.zeros(0, np.uint32), sizes
        return spread(np.frombuffer(self.flat, np.uint32), first, sizes), sizes


def spread(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The slices ``values[first : first + count]``, one after another."""
    total = int(count.sum())
    if not total:
        return values[:0]
    shift = first - (np.cumsum(count) - count)
    return values[np.repeat(shift, count) + np.arange(total)]
