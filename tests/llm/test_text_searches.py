"""Personal data, secrets, sketches, mixing and toxicity on small made-up texts.

All names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import time
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm.expressions import count_below, running
from shoplake.llm import mixing
from shoplake.llm.mixing import mix_sources
from shoplake.llm.private_data import KINDS, base_spans, find_private_data, luhn
from shoplake.llm.secrets import find_secrets
from shoplake.llm.sketches import fingerprints_with_edits
from shoplake.llm.toxicity import toxic_texts


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"\D", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_forms_of_personal_data():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice("a@b.-1234567890 +()é.@") for _ in range(rng.randrange(60)))
        assert base_spans(text) == plain_spans(text)
    assert base_spans("é 4111 1111-1111 1111") == [(2, 2, 21)]
    assert base_spans("9" * 200_000 + "a" * 200_000 + "@") == []


def test_context_gives_identifiers_away(spark):
    texts = [f"x{i} my account mail: u{i}@example.org thanks" for i in range(12)]
    texts += ["so my account mail: user-4471-b thanks", "page 1234 of 5678", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in find_private_data(docs).collect()}
    assert [(KINDS[s.kind], texts[12][s.start : s.end]) for s in found[12].more] == [("email", "user-4471-b")]
    assert all(len(found[i].spans) == 1 and not found[i].more for i in range(12))
    assert not any(found[i].spans or found[i].more for i in (13, 14, 15))


def test_secrets(spark):
    rng = random.Random(8)
    draw = lambda signs, n: "".join(rng.choice(signs) for _ in range(n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [f'é Api-key api_key = "{draw(letters, 40)}"; PASSWORD:abc token: token: abcdefgh' for _ in range(80)]
    texts += [f"key AKIA{draw(letters[:26], 16)} and {'0af3' * 6}", f"look {draw(letters, 40)}1 here"]
    texts += ["ordinary_identifier_names_are_fine_2 " * 40, None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assign = re.compile(
        r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    )
    for i in range(80):
        expected = [m.span() for m in assign.finditer(texts[i]) if len(m[1]) >= 6]
        assert [(s.start, s.end) for s in found[i].spans if s.kind == 0] == expected
    assert sorted(texts[80][s.start : s.end][:4] for s in found[80].spans) == ["0af3", "AKIA"]
    assert [texts[81][s.start : s.end] for s in found[81].more] == [texts[81].split()[1]]
    assert not any(found[i].spans or found[i].more for i in (82, 83, 84))


def test_names_with_numbers_are_no_secrets(spark):
    rng = random.Random(12)
    draw = lambda n: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))
    words = "monthly sales report meeting notes articles annual customer delivery overview".split()
    prose = [" ".join(rng.choices(words, k=60)) for _ in range(100)]
    # Made-up keys, for the model of random strings.
    keys = [f"api_key = {draw(40)}" for _ in range(100)]
    names = ["monthly_sales_report_2024_03", "2024-03-15_meeting_notes", "articles/2024/03/annual-report"]
    secret = draw(39) + "7"
    for known in ([], ["customer_overview_2023_11 2023-10-02_sales_notes notes/2022/12/delivery-report"] * 20):
        texts = [*prose, *keys, *known, f"see {' and '.join(names)} or {secret}"]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: r.more for r in find_secrets(docs).collect()}
        assert [texts[i][s.start : s.end] for i in found for s in found[i]] == [secret]


def test_sketches_of_edited_texts(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(str(rng.random()) for _ in range(n))
    texts = {3: text(400), 10: text(300), 11: None, 40: text(2)}
    texts[41] = texts[40]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints_with_edits(docs).collect()}
    ids = sorted(texts)
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        own, following = texts[doc_id] or "", texts[after] or ""
        cut = len(own) // 4
        edited = own[: len(own) - cut] + following[:cut]
        assert found[doc_id].n_chars == len(own)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert 0.5 < found[3].near_edited < 0.95 and found[3].near_next == 0
    assert found[40].near_next == 1 and found[40].fingerprint == found[41].fingerprint


def test_mix_meets_targets(spark):
    rng = random.Random(10)
    rows = [
        (i, " ".join(["w"] * rng.randrange(1, 80)), rng.choice(["a", "b", "c", None])) for i in range(800)
    ]
    rows += [(900, "one two", "tiny"), (901, None, "a"), (902, "", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    total = sum(r.size for r in found)
    sources = {doc_id: source for doc_id, _, source in rows}
    by_source = {}
    for r in found:
        assert r.taken <= 3 * r.size
        by_source.setdefault(sources[r.doc_id], []).append(r)
    targets = {s: rs[0].target for s, rs in by_source.items()}
    assert targets["tiny"] == 6 and targets["none"] == 0
    assert np.isclose(sum(targets.values()), total)
    assert np.isclose(targets["b"] / targets["a"], 2) and np.isclose(targets["c"] / targets["a"], 3)
    for rs in by_source.values():
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= 40
    assert sorted(map(tuple, mix_sources(docs.repartition(7)).collect())) == sorted(map(tuple, found))


def shared_out(sizes):
    """Targets by giving out what is left over until no source is above its most."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        unit = left / max(sum(weight[s] for s in open_), 1)
        above = [s for s in open_ if weight[s] * unit > 3 * sizes[s]]
        if not above:
            return full | {s: weight[s] * unit for s in open_}
        full |= {s: 3 * sizes[s] for s in above}
        left = sum(sizes.values()) - sum(full.values())


def test_common_sizes_are_mixed_in_parts(spark, monkeypatch):
    rng = random.Random(15)
    rows = [(i, " ".join(["w"] * rng.choice([5, 5, 5, 7, 60])), rng.choice("aaaaabcdefg")) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    whole = {r.doc_id: r for r in mix_sources(docs).collect()}
    monkeypatch.setattr(mixing, "PART_ROWS", 20)
    parts = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(parts) == len(whole) == len(rows)
    sizes, taken = {}, [{}, {}]
    for i, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
        for found, sums in zip((whole, parts), taken):
            key = source, found[i].size
            sums[key] = sums.get(key, 0) + found[i].copies
    assert taken[0] == taken[1]
    targets = shared_out(sizes)
    assert all(np.isclose(parts[i].target, targets[source]) for i, _, source in rows)


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(11)
    words = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    # Made-up stand-ins for insults.
    bad = ["grumbast", "zortelig"]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = rng.choices(words, k=40) + ([rng.choice(bad)] * 2 if toxic else [])
        texts.append((i, " ".join(text)))
        labels.append((i, rng.randrange(2), int(toxic)))
    docs = spark.createDataFrame(texts + [(700, None), (701, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.rejected for r in toxic_texts(docs, known).collect()}
    right = [found[i] == bool(labels[i][2]) for i in range(400, 600)]
    assert sum(right) >= 195 and not found[700] and not found[701]
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert not any(r.rejected for r in toxic_texts(docs, nothing).collect())


def test_running_totals_and_bisection(spark):
    rng = random.Random(13)
    lists = [[rng.randrange(100) for _ in range(n)] for n in (0, 1, 63, 64, 65, 200, 5000)]
    df = spark.createDataFrame([(x,) for x in lists], "x array<int>")
    found = df.select(
        "x",
        running(F.col("x"), lambda a, b: a + b).alias("sums"),
        running(F.col("x"), F.greatest).alias("most"),
        count_below(F.array_sort("x"), F.lit(37)).alias("below"),
    ).collect()
    for r in found:
        assert r.sums == list(accumulate(r.x)) and r.most == list(accumulate(r.x, max))
        assert r.below == sum(v < 37 for v in r.x)


def test_very_long_texts(spark):
    """Made-up keys, and texts of one long run; each is searched in linear time."""
    rng = random.Random(14)
    draw = lambda n: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))
    keys = [draw(31) + "7" for _ in range(20_000)]
    texts = ["漢" * 1_000_000, "x" * 1_000_000 + "1", " ".join(keys), " ".join(f"token={k}" for k in keys)]
    texts += [f"api_key = {draw(40)}" for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert [len(found[i].spans) for i in range(4)] == [0, 0, 0, 20_000]
    assert not found[0].more and not found[3].more
    assert len(found[2].more) >= 0.99 * len(keys)
    assert all(texts[3][s.start : s.end] == f"token={k}" for s, k in zip(found[3].spans, keys))
    assert [len(r.spans) for r in find_private_data(docs.where("doc_id < 2")).collect()] == [0, 0]
    assert time.monotonic() - began < 120


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, kind int, value string")
    assert find_secrets(docs).isEmpty() and find_private_data(docs).isEmpty()
    assert fingerprints_with_edits(docs).isEmpty() and mix_sources(docs).isEmpty()
