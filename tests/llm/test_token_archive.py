"""Token archives: exact round trips and ids equal to the tokenizer library's."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplake.llm.range_coder import decode_block, encode_block
from shoplake.llm.token_archive import (
    END_ID,
    TOKENIZER_FILE,
    WordTokenizer,
    open_block,
    read_archive,
    read_checksums,
    write_archive,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 299), max_size=700), st.integers(300, 50_000))
def test_coder_round_trip(ids, vocabulary):
    ids = np.array(ids, np.int32)
    assert decode_block(encode_block(ids, vocabulary), len(ids), vocabulary).tolist() == ids.tolist()


def test_coder_learns_repetition():
    rng = np.random.default_rng(3)
    ids = np.tile(rng.integers(0, 40_000, 1000), 300).astype(np.int32)
    coded = encode_block(ids, 49_408)
    assert (decode_block(coded, len(ids), 49_408) == ids).all()
    assert len(coded) < len(ids)  # under 8 bits an id, against 16 stored plainly


def test_archive_equals_library(spark, tmp_path):
    rng = random.Random(2)
    signs = " \n\tabcDEé.,'s1234\x1c ́ΣΑ"
    texts = ["", None, "The dog's bed, it's <|endoftext|> A.B... ok.", "x" * 5000] + [
        "".join(rng.choice(signs) for _ in range(rng.randrange(300))) for _ in range(150)
    ]
    rows = [(i * 7 % 1009, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    path = str(tmp_path / "archive")
    write_archive(docs.repartition(5), path, block_ids=900)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    library.encode_special_tokens = True
    found = {r.doc_id: r for r in read_archive(spark, path).collect()}
    sums = {r.doc_id: r for r in read_checksums(spark, path).collect()}
    assert len(found) == len(sums) == len(texts)
    start = 0
    for doc_id, text, _ in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert found[doc_id].ids == ids
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        assert sums[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_unseen_words_are_tokenised_together():
    """Words are made up for the test; some hold the mark that parts them."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abcdeé019'.!~") for _ in range(rng.randrange(1, 9))) for _ in range(3000)}
    words = ["~", "~~", "a~", "~a", *sorted(words)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        tokenizer = WordTokenizer(file.read())
    library, texts = tokenizer.library, []

    class Counted:
        def encode_batch_fast(self, batch, **options):
            texts.extend(batch)
            return library.encode_batch_fast(batch, **options)

    tokenizer.library = Counted()
    ids, counts = tokenizer.encode(words)
    want = [library.encode(w, add_special_tokens=False).ids for w in words]
    assert ids.tolist() == [i for found in want for i in found]
    assert counts.tolist() == [len(found) for found in want]
    assert len(texts) < len([w for w in words if "~" in w]) + 100


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([], "doc_id long, text string"), path)
    assert read_archive(spark, path).collect() == []


def test_damage_is_noticed():
    ids = np.arange(500, dtype=np.int32)
    coded = bytearray(encode_block(ids, 600))
    right = zlib.crc32(ids.astype("<u4").tobytes())
    assert open_block([1], [500], 600, right, bytes(coded))[0].tolist() == ids.tolist()
    coded[len(coded) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        open_block([1], [500], 600, right, bytes(coded))
