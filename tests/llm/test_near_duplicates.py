"""SimHash groups, vector links and line chunks against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash

from shoplake.llm import line_chunks
from shoplake.llm.cover_tree import link_vectors
from shoplake.llm.line_chunks import split_pieces, without_pieces, without_repeated_chunks


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}
    for a, b in links:
        old, new = root[a], root[b]
        root.update({n: min(old, new) for n, r in root.items() if r in (old, new)})
    return root


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = [(c + rng.normal(size=8) * 0.12).tolist() for c in centres for _ in range(60)]
    vectors += rng.normal(size=(100, 8)).tolist() + [vectors[0]] * 3
    rows = [(i * 3, v, int(i % 3 > 1), 0) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 8, [nan] * 8, [inf] + [1.0] * 7, [None] + [1.0] * 7]
    rows += [(5000 + i, v, 0, 0) for i, v in enumerate(odd)] + [(6000, vectors[0], None, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links int")
    found = {r.vec_id: r for r in link_vectors(table).collect()}
    assert len(found) == len(rows)
    whole = np.array([r[1] for r in rows[: len(vectors)]], np.float32).astype(float)
    units = whole / np.linalg.norm(whole, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = groups([(a * 3, b * 3) for a, b in zip(*np.nonzero(near))], [r[0] for r in rows])
    for i, row in enumerate(rows):
        got = found[row[0]]
        assert got.n_links == (near[i].sum() if i < len(vectors) else 0)
        assert (got.component_id, got.kept) == (root[row[0]], root[row[0]] == row[0])


def test_repeated_passages_are_cut_whole(spark):
    rng = random.Random(3)
    line = lambda words=3: " ".join(str(rng.random()) for _ in range(words))
    long, short, block = [line() for _ in range(60)], [line(15) for _ in range(2)], [line(60)]
    texts = [
        "\n".join([line() for _ in range(n)] + long + [line()] + short + [line(), *block, line()])
        for n in (3, 8, 1)
    ]
    few = f"{line()}\n{line()}"
    clean = ["\n".join(line() for _ in range(20)), "same line", "same line", few, "", "\n\n", None]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *clean, few])]
    # The same row again, and another text under an id that is taken.
    other = "\n".join(line() for _ in range(80))
    rows += [rows[1], (2, other, "x"), (None, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string")
    found = [tuple(r) for r in without_repeated_chunks(docs).select("doc_id", "text", "removed_lines").collect()]
    passages = {*long, *short, *block}
    left = lambda text: "\n".join(x for x in text.split("\n") if x not in passages)
    expected = [(0, texts[0], 0), (1, left(texts[1]), 63), (1, left(texts[1]), 63), (2, left(texts[2]), 63)]
    expected += [(i, text, 0) for i, text in enumerate(clean, len(texts))]
    expected += [(len(texts + clean), "", 2), (2, other, 0), (None, texts[0], 0)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_short_runs_of_lines_are_cut(spark):
    texts = ["Yes.\nNo.", "one\nYes.\nNo.\ntwo", "Yes.\nNo.", "Yes.", "so\nso\nso", "a\n\nb", "a\n\nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_chunks(docs).collect()}
    assert [found[i] for i in range(3)] == [(texts[0], 0), ("one\ntwo", 2), ("", 2)]
    assert [found[i] for i in range(3, 7)] == [(t, 0) for t in texts[3:]]


def test_functions_keep_their_closing_lines(spark):
    # Source code made up for the test.
    code = lambda name, value: f"int {name}() {{\n  if (ready) {{\n    return {value};\n  }}\n}}"
    texts = [code("width", 3), code("height", 5), code("depth", 8)]
    docs = spark.createDataFrame(
        [(i, t.replace("ready", f"ready{i}")) for i, t in enumerate(texts)], "doc_id long, text string"
    )
    assert [r.removed_lines for r in without_repeated_chunks(docs).collect()] == [0, 0, 0]


def test_pasted_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    sentence = lambda: " ".join(rng.choices(words, k=rng.randrange(1, 25))) + "."
    hosts, passages = [], []
    for _ in range(60):
        passage = []
        while sum(len(s.split()) for s in passage) <= 50:
            passage.append(sentence())
        passages.append(" ".join(passage))
        for _ in range(2):
            lead, rest = [[sentence() for _ in range(rng.randrange(1, 9))] for _ in range(2)]
            hosts.append((" ".join(lead), passages[-1], " ".join(rest)))
    docs = spark.createDataFrame([(i, " ".join(h)) for i, h in enumerate(hosts)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in without_repeated_chunks(docs).collect()}
    for i, (lead, passage, rest) in enumerate(hosts):
        assert left[i] == (f"{lead} {rest}" if i % 2 else f"{lead} {passage} {rest}")


def test_passages_within_lines_are_cut(spark):
    rng = random.Random(4)
    sentence = lambda: " ".join(str(rng.randrange(10**9)) for _ in range(9)) + "."
    a, b, c, *hosts = [sentence() for _ in range(12)]
    host = iter(hosts)
    texts = [f"{next(host)} {a} {b}\n{c} {next(host)}" for _ in range(3)]
    texts += [f"{next(host)} {a} {next(host)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_chunks(docs).collect()}
    assert found[0] == (texts[0], 0) and found[3] == (texts[3], 0)
    assert [found[i] for i in (1, 2)] == [(f"{hosts[2 * i]}\n{hosts[2 * i + 1]}", 2) for i in (1, 2)]


def test_pieces_leave_the_rest_as_it_was():
    text = b"\n a b.  c! d \n\n\ne. \nf.g\r\n  \n"
    assert split_pieces(text) == ([b" a b.", b"c!", b"d ", b"e.", b"f.g\r"], [1, 1, 1, 4, 5])
    assert without_pieces(text, set()) == text
    assert without_pieces(text, {1}) == b"\n a b. d \n\n\ne. \nf.g\r\n  \n"
    assert without_pieces(text, {2, 3}) == b"\n a b.  c!\nf.g\r\n  \n"
    assert without_pieces(b"a. b.\n\nc. ", {0, 1, 2}) == b""


def test_texts_are_cut_into_pieces_a_few_at_a_time(monkeypatch):
    texts = [" ".join(f"w{i * k}" for k in range(40)) + ".\nEnd." for i in range(60)] + ["", None]
    batch = pa.RecordBatch.from_pydict(
        {"doc_id": range(62), "version": range(62), "text": pa.array(texts, pa.string())}
    ).slice(0, 61)
    (whole,) = line_chunks._chunks(iter([batch]))
    monkeypatch.setattr(line_chunks, "GROUP_BYTES", 1000)
    parts = list(line_chunks._chunks(iter([batch])))
    assert len(parts) > 10
    rows = [row for part in parts for row in part.to_pylist()]
    by_place = lambda row: (row["doc_id"], row["piece"], row["key"])
    assert sorted(rows, key=by_place) == sorted(whole.to_pylist(), key=by_place)
