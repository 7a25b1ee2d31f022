"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from shoplake.llm import merkle_manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, n int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the hashes to the left and right of each leaf's line to it."""
    paths = [[] for _ in hashes]
    members = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(a, min(a + 8, len(hashes))) for a in range(0, len(hashes), 8)]
        for run in runs:
            for j in run:
                beside = "".join(hashes[run.start : j]), "".join(hashes[j + 1 : run.stop])
                for i in members[j]:
                    paths[i].append(beside)
        members = [sum((members[j] for j in run), []) for run in runs]
        hashes = [sha("".join(hashes[run.start : run.stop])) for run in runs]
    return hashes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    first = lambda value: (value is not None, value if value is not None else 0)
    by_lang = {}
    for row in sorted(rows, key=lambda r: (first(r[0]), leaf(r))):
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf(r) for r in by_lang[lang]]) for lang in langs]
    root, upper = tree([subroot for subroot, _ in trees])
    return sorted(
        (repr(row[0]), leaf(row), subroot, root, repr(path + above))
        for lang, (subroot, paths), above in zip(langs, trees, upper)
        for row, path in zip(by_lang[lang], paths)
    )


def found(spark, rows: list[tuple]) -> list[tuple]:
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn(
        "leaf", M.leaf_hash(*map(F.col, M.LEAF_COLUMNS))
    )
    table = M.merkle_paths(leaves.select("lang", "doc_id", "leaf"))
    return sorted(
        (repr(r.doc_id), r.leaf, r.subroot, r.root, repr([tuple(s) for s in r.path]))
        for r in table.collect()
    )


def rows(sizes: dict) -> list[tuple]:
    pick = random.Random(5)
    return [
        (pick.randrange(10**6), pick.choice(["web", None]), lang, i, pick.choice(["é\n", "", None, "Ab" * 99]), "x", 1)
        for lang, size in sizes.items()
        for i in range(size)
    ]


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 73, "": 2, "ß": 64, "z": 65},
     {f"lang-{i}": 1 + i % 3 for i in range(20)}],
)
def test_paths_are_those_of_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(M, "BLOCK", 64)
    table = rows(sizes)
    assert found(spark, table) == expected(table)


def test_repeated_rows_and_missing_ids(spark):
    table = [(None, None, None, None, None, "x", 1)] * 3 + [(7, "a", "en", 1, "b", "x", 1)] * 10
    assert found(spark, table) == expected(table)


def test_no_rows(spark):
    assert found(spark, []) == []


def test_changed_texts_do_not_verify(spark, tmp_path):
    table = rows({"en": 30, None: 5})
    spark.createDataFrame(table, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    checked = M.document_manifest(spark, str(tmp_path)).collect()
    assert len(checked) == 35
    texts = {r[0]: r[4] for r in table}

    for row in checked:
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and "A" in (texts[row.doc_id] or "")
        assert row.verified == (not changed) == (row.folded_root == row.root)
