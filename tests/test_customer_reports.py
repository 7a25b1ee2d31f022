"""Recommendations and retention: reference SQL by DuckDB, and small tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import product

import duckdb
import pytest

from shoplake.operators import recommendations as R
from shoplake.plans import customer_reports as C


@pytest.mark.parametrize("table_set", ["small", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(C.recommend_products, C.RECOMMEND_PRODUCTS_SQL), (C.user_retention, C.USER_RETENTION_SQL)]
)
def test_against_sql(spark, small_dir, odd_dir, table_set, job, sql):
    folder = small_dir if table_set == "small" else odd_dir
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("shop_events", "product_catalog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    assert sorted(map(tuple, job(spark, folder).collect())) == sorted(con.execute(sql).fetchall())


def expected(held: dict[str, set[str]], top: int) -> set[tuple]:
    n = Counter(p for products in held.values() for p in products)
    both = Counter(pair for products in held.values() for pair in product(products, products))
    rows = set()
    for user, products in held.items():
        scores = defaultdict(float)
        for (a, b), count in both.items():
            if a in products and b not in products:
                scores[b] += count / math.sqrt(n[a] * n[b])
        best = sorted((-round(score, 6), b) for b, score in scores.items())
        rows |= {(user, i + 1, b, -score) for i, (score, b) in enumerate(best[:top])}
    return rows


@pytest.mark.parametrize("slice_size", [2, 1000])
def test_user_with_all_products(spark, tmp_path, monkeypatch, slice_size):
    """A user who has nearly all products is paired in slices."""
    monkeypatch.setattr(R, "SLICE", slice_size)
    held = {f"u{i}": {f"p{j}" for j in range(9) if (i * 7 + j * j) % 4 == 0} for i in range(12)}
    held["all"] = {f"p{j}" for j in range(8)}
    rows = [(u, p) for u, products in held.items() for p in products for _ in range(2)]
    rows += [(None, "p1"), ("u1", None), ("u1", "P1"), ("u1", "p1 "), ("nobody", "unknown")]
    events = spark.createDataFrame(rows, "user_id string, product_id string")
    catalog = spark.createDataFrame([(f"p{j}",) for j in range(9)], "product_id string")
    got = {tuple(r) for r in R.recommendations(events, catalog, str(tmp_path), top=3).collect()}
    assert got == expected({u: p for u, p in held.items() if p}, 3)


def test_weeks_begin_on_monday(spark, tmp_path):
    day = dt.datetime(2024, 3, 3, 23, 59, 59)  # a Sunday
    rows = [("a", day), ("a", day), ("a", day + dt.timedelta(seconds=1)), ("b", day + dt.timedelta(days=1)),
            ("b", day + dt.timedelta(days=20)), (None, day), ("c", None)]
    spark.createDataFrame(rows, "user_id string, event_time timestamp").write.parquet(
        f"{tmp_path}/shop_events.parquet")
    got = {tuple(r) for r in C.user_retention(spark, str(tmp_path)).collect()}
    assert got == {
        (dt.date(2024, 2, 26), 0, 1, 1, 1.0), (dt.date(2024, 2, 26), 1, 1, 1, 1.0),
        (dt.date(2024, 3, 4), 0, 1, 1, 1.0), (dt.date(2024, 3, 4), 2, 1, 1, 1.0),
    }


def test_sets_are_dealt_by_their_scores(spark, monkeypatch):
    """A task's scores are bounded, however many sets and products there are."""
    monkeypatch.setattr(R, "TASK_SCORES", 500)
    sets = spark.range(1000).withColumnRenamed("id", "set_id")
    pairs = [(f"p{a}", f"p{b}", 1.0) for a in range(10) for b in range(10)]
    likeness = spark.createDataFrame(pairs, "product_id string, other string, likeness double")
    assert R.scoring_tasks(sets, likeness) == 1000 * 10 / 500
    assert R.scoring_tasks(sets, likeness.limit(0)) == spark.sparkContext.defaultParallelism
