"""Event-store jobs against their reference SQL, run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from shoplake.plans import store_reports as R

CASES = [
    (R.enrich_store_with_catalog, R.ENRICH_STORE_WITH_CATALOG_SQL),
    (R.check_store_rows, R.CHECK_STORE_ROWS_SQL),
    (R.store_distinct_records, R.STORE_DISTINCT_RECORDS_SQL),
    (R.store_conflicting_ids, R.STORE_CONFLICTING_IDS_SQL),
    (R.store_upsert_latest, R.STORE_UPSERT_LATEST_SQL),
    (R.lateness_buckets, R.LATENESS_BUCKETS_SQL),
    (R.hourly_type_counts, R.HOURLY_TYPE_COUNTS_SQL),
    (R.distinct_users_per_day, R.DISTINCT_USERS_PER_DAY_SQL),
    (R.top_users_by_events, R.TOP_USERS_BY_EVENTS_SQL),
    (R.revenue_by_category_day, R.REVENUE_BY_CATEGORY_DAY_SQL),
    (R.daily_funnel, R.DAILY_FUNNEL_SQL),
    (R.user_sessions, R.USER_SESSIONS_SQL),
    (R.cart_abandonment_by_day, R.CART_ABANDONMENT_BY_DAY_SQL),
]


def normal(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    return value


def rows(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("shop_events", "product_catalog", "event_types"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    got = job(spark, folder).collect()
    assert rows(got) == rows(duck(folder, sql))
