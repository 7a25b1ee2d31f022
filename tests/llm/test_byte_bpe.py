"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from shoplake.llm.byte_bpe import (
    RANKS_FILE,
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip_digests,
    split_texts,
)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ODD_TEXTS = [
    "",
    " ",
    "  \n\n  x  ",
    "it's we're 'sure' I'll 'S '' 's's'reader !'s \n's",
    "a b　　c \x1c d\x85",
    "Précis 12½Ⅷ café 中文 \U0001f600\U0001f600",
    "x" * 3000 + "\n" * 700,
    "tail   ",
]


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = read_ranks(file.read())
    return tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    signs = " '\n\tstrevlmdSLab12!.,é ́"
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(600))) for _ in range(n)]


def test_ids_equal_the_librarys(spark, library):
    texts = ODD_TEXTS + random_texts(200)
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x")],
        "doc_id long, text string, ids string",
    )
    rows = encode_texts(docs).collect()
    assert len(rows) == len(docs.collect())
    for row in rows:
        text = "" if row.doc_id is None else texts[row.doc_id]
        assert row.ids == library.encode_ordinary(text)
        pieces = [library.decode_single_token_bytes(i) for i in row.ids]
        assert row.byte_starts == [len(b"".join(pieces[:k])) for k in range(len(pieces))]


def test_round_trip_and_digests(spark, library):
    texts = ODD_TEXTS + random_texts(20)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode_ids(encode_texts(docs)).collect():
        assert bytes(row.content).decode() == texts[row.doc_id]
    for row in round_trip_digests(docs).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(empty).collect() == []
    assert round_trip_digests(empty).collect() == []


def test_pieces_of_several_texts_do_not_join():
    pieces, counts = split_texts(["ab", "", " c", "d"])
    assert pieces == ["ab", " c", "d"] and counts.tolist() == [1, 0, 1, 1]
