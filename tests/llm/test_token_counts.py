"""Token counts against the tokenizers' own libraries, and what the cache saves."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from shoplake.llm import token_counts as T

SCHEMA = "doc_id long, text string, n_tokens string, digest string, part int"
PIECES = ["a", "B", "é", "1", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "'s", "!", "中", "<|endoftext|>"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_count(name: str):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def texts() -> list[str]:
    pick = random.Random(3)
    made = ["".join(pick.choices(PIECES, k=pick.randrange(15))) for _ in range(3000)]
    return ["", " ", "a" * 5000, "word " * 40_000, "中" * 30_000, *made]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_the_librarys(monkeypatch, name):
    monkeypatch.setattr(T, "BLOCK_CHARS", 50)
    with open(tokenizer_file(name), "rb") as file:
        counter = T.TokenCounter(file.read())
    count = library_count(name)
    for text in texts():
        assert counter.count(text) == count(text), repr(text[:50])


def test_every_row_is_counted(spark):
    rows = [(1, "one two"), (2, None), (2, None), (None, "one two"), (3, ""), *[(i, "copy") for i in range(9, 500)]]
    docs = spark.createDataFrame([(*r, "x", "y", 0) for r in rows], SCHEMA)
    count = library_count("byte_bpe_50k.json")
    expected = sorted((i or 0, len((t or "").encode()), count(t or "")) for i, t in rows)
    found = T.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in found) == expected


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert T.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect() == []


def test_a_cache_is_added_to_and_trusted(spark, tmp_path):
    cache, path = str(tmp_path / "cache"), tokenizer_file("byte_bpe_50k.json")
    docs = lambda *texts: spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], SCHEMA)
    stored = lambda: spark.read.parquet(cache)
    T.count_tokens(docs("one", "one", "two"), path, cache).collect()
    assert stored().count() == 2
    T.count_tokens(docs("two", "three", "one"), path, cache).collect()
    assert stored().count() == 3
    # Counts are read from the cache: one made up for the test comes back.
    other = str(tmp_path / "other")
    stored().withColumn("n_tokens", F.col("n_tokens") + 70).write.partitionBy("tokenizer").parquet(other)
    assert {r.n_tokens for r in T.count_tokens(docs("one", "three"), path, other).collect()} == {71}
    # Another tokenizer has counts of its own.
    T.count_tokens(docs("one"), tokenizer_file("piece_bpe_32k.model"), cache).collect()
    assert stored().count() == 4
