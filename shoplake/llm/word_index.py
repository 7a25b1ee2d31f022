"""An FM-index over word ids, for phrases of up to ``DEPTH`` words.

The index of a text is the word before each of its suffixes, with the suffixes in
order of their first ``DEPTH`` words. All suffixes that begin with one phrase are
neighbours, so a phrase is an interval of that order and occurs as often as the
interval is long. Taking a word to the left leads to another interval, which only
those words tell. Word 0 stands between pieces and belongs to no phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Words of the longest phrases that an index can tell apart.
DEPTH = 4


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and each key's number among the distinct ones."""
    order = np.argsort(keys)
    changes = np.diff(keys[order]) != 0
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = np.concatenate([[0], np.cumsum(changes)])
    return order, numbers


def words_before(text: np.ndarray) -> np.ndarray:
    """The index of ``text``: word ids with a 0 after every piece."""
    if not len(text):
        return text
    words = text.astype(np.int64)
    _, pairs = _numbered(words * (words.max() + 1) + np.roll(words, -1))
    order, _ = _numbered(pairs * (pairs.max() + 1) + np.roll(pairs, -2))
    return text[order - 1]


def packed(before: np.ndarray) -> bytes:
    """An index in few bytes: neighbours in it are often the same word."""
    planes = before.astype(np.int32).view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(content: bytes, words: int) -> np.ndarray:
    """The index of ``words`` words and marks that :func:`packed` gave."""
    planes = pa.decompress(content, 4 * words, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


class Phrases:
    """The intervals of all phrases of some length in one index.

    ``number`` tells the interval of every suffix, and ``starts`` where each begins.
    """

    def __init__(self, first: np.ndarray, following: np.ndarray, changes: np.ndarray) -> None:
        self.first, self.following = first, following
        self.starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        self.number = np.concatenate([[0], np.cumsum(changes)])
        self.count = np.diff(np.append(self.starts, len(first)))

    @classmethod
    def of_one_word(cls, before: np.ndarray) -> Phrases:
        """Single words in the index ``before``."""
        following = np.argsort(before, kind="stable")
        first = before[following]
        return cls(first, following, np.diff(first) != 0)

    def longer(self) -> Phrases:
        """Phrases with one more word on the left."""
        rest = self.number[self.following]
        return Phrases(self.first, self.following, (np.diff(self.first) != 0) | (np.diff(rest) != 0))

    def extends(self, kept: np.ndarray) -> np.ndarray:
        """For every suffix, whether its phrase and the one a word further are ``kept``.

        ``kept`` has a flag for each interval. Phrases with a word more, on the left or
        on the right, can only be frequent where this holds.
        """
        here = kept[self.number]
        return here & here[self.following]
