"""Connected components against a plain search, in one task and in many."""

from __future__ import annotations

import random

import pytest

from shoplake.llm.components import connected_components
from shoplake.llm.scratch import Scratch


def expected(links):
    root = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        old, new = root.get(a, a), root.get(b, b)
        members = {k for k, r in root.items() if r in (old, new)} | {a, b}
        root.update(dict.fromkeys(members, min(old, new)))
    return root


@pytest.mark.parametrize("task_links", [0, 1_000_000])
def test_components(spark, task_links):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, 500 + i) for i in range(1, 60)]
    loose = [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(70)]
    links = chain + star + loose + [(7, 7), (None, 3), (3, None), (101, 100)] + star[:5]
    table = spark.createDataFrame(links, "x long, y long")
    found = connected_components(table, "x", "y", Scratch(spark, "t"), task_links=task_links)
    rows = found.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == expected(links)


def test_no_links(spark):
    table = spark.createDataFrame([], "x long, y long")
    assert connected_components(table, "x", "y", Scratch(spark, "t")).collect() == []
