"""Phrases against counts taken in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplake.llm import collocations as C
from shoplake.llm.word_index import Phrases, words_before

SCHEMA = "lang string, text string, phrase string, n int"


def expected(rows: list[tuple], top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= C.LEAST_COUNT}
        covered = {
            long[i : i + size]
            for long, a in frequent.items()
            for size in range(2, len(long))
            for i in range(len(long) - size + 1)
            if 100 * a >= 80 * count[long[i : i + size]]
        }
        scored = []
        for phrase in frequent.keys() - covered:
            a = count[phrase]
            score, _, l, r = min(
                (2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                for k in range(1, len(phrase))
            )
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


def found(spark, rows: list[tuple], top: int = 2000, **shards: int) -> list[tuple]:
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, C.collocations(docs, top, **shards).collect()))


def corpus(seed: int, texts: int) -> list[tuple]:
    pick = random.Random(seed)
    words = ["a", "B", "b", "é", "É", "\x01", "the", "The", "of", "x-y", *map(str, range(30))]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n"]
    return [
        (pick.choice(["en", "en", "en", "de", None, "und"]),
         "".join(pick.choice(words[: pick.choice([5, 40])]) + pick.choice(gaps) for _ in range(pick.randrange(80))))
        for _ in range(texts)
    ]


@pytest.mark.parametrize("shard_words", [2_000_000, 300])
def test_phrases_are_those_of_plain_counts(spark, shard_words):
    rows = corpus(1, 600) + [(None, None), ("en", ""), ("fr", "seul")]
    assert found(spark, rows, shard_words=shard_words) == expected(rows, 2000)
    assert found(spark, rows, 3, shard_words=shard_words) == expected(rows, 3)


def test_texts_split_in_blocks_have_the_same_words():
    texts = [text or "" for _, text in corpus(2, 50)]
    whole, split = C._Shard(), C._Shard()
    for text in texts:
        whole.add(text)
        split.add(text, block_bytes=5)
    assert np.array_equal(np.concatenate(whole.parts), np.concatenate(split.parts))


def test_repeated_and_long_texts(spark):
    rows = [("en", "one two three four five. one two")] * 40 + [("de", "sehr lang, " * 50_000 + "w" * 100_000)]
    assert found(spark, rows) == expected(rows, 2000)


def test_no_rows_and_no_phrases(spark):
    assert found(spark, []) == []
    assert found(spark, [("en", "nothing is frequent here"), (None, None)]) == []


def test_intervals_count_phrases():
    pick = np.random.default_rng(4)
    text = pick.integers(0, 6, 3000).astype(np.int32)
    text[-1] = 0
    phrases = Phrases.of_one_word(words_before(text))
    for length in range(1, 5):
        counted = Counter(tuple(np.roll(text, -i)[:length].tolist()) for i in range(len(text)))
        intervals = {}
        for start, count in zip(phrases.starts, phrases.count):
            at, words = start, []
            for _ in range(length):
                words.append(int(phrases.first[at]))
                at = phrases.following[at]
            intervals[tuple(words)] = int(count)
        assert intervals == counted
        phrases = phrases.longer()
