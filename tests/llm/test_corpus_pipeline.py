"""The corpus stages one after another, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(21)
    words = [f"w{a}{b}{c}" for a in "abcdefgh" for b in "klmnopqr" for c in "stuvwxyz"]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    passage = "\n".join(text(12) for _ in range(5))
    rows, labels = [], []
    for i in range(200):
        # A made-up stand-in for an insult.
        toxic = i % 5 == 0
        rows.append((i, text() + " grumbast" * 2 * toxic))
        labels.append((i, 1, int(toxic)))
    rows += [(300, f"{text()}\n{passage}"), (301, f"{text()}\n{passage}"), (302, rows[1][1]), (303, None), (303, None)]
    table = [(i, t, "ab"[i % 2], "en", len(t or "")) for i, t in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string, lang string, n_chars long")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        path = f"{tmp_path}/stage-{number}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r.doc_id: r for r in docs.collect()})
    toxic = {i for i, _, bad in labels if bad}
    assert not toxic & kept[0].keys() and len(kept[0]) == len(dict(rows)) - len(toxic)
    assert passage in kept[1][300].text and passage not in kept[1][301].text
    assert kept[1][301].n_chars == len(kept[1][301].text)
    assert 1 in kept[1] and 302 not in kept[1]
    assert kept[2].keys() <= kept[1].keys() and {1, 300, 301} <= kept[2].keys()
    assert kept[3].keys() <= kept[2].keys()
