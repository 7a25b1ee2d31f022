"""Jobs over the typed event store (``shop_events``).

Each function takes a Spark session and a data folder holding the
``shop_events``, ``product_catalog`` and ``event_types`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.lookup import dimension
from shoplake.operators import store as S
from shoplake.operators.sessions import session_summary
from shoplake.plans.staging import stage
from shoplake.plans.versions import finished_versions, version_numbers
from shoplake.session import prepare_session, run_folder
from shoplake.sources import tables


def _store(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return tables.shop_events(spark, folder)


def enrich_store_with_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows of known products with the catalog's name, price, category."""
    return S.enrich_with_catalog(
        _store(spark, folder), tables.product_catalog(spark, folder)
    )


def back_date_events(
    spark: SparkSession, folder: str, seed: int = 42
) -> DataFrame:
    """Late-data test input: about 10% of event times moved back 5-45 s."""
    events = _store(spark, folder)
    return S.back_date(events, seed=seed, key_cols=S.STORE_COLUMNS).select(
        "event_id", "received_at", "event_time", "new_time"
    )


def check_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Field, domain and catalog flags of every store row."""
    return S.store_row_checks(
        _store(spark, folder),
        tables.product_catalog(spark, folder),
        tables.event_types(spark, folder),
    )


def store_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct store rows with their number of copies."""
    return S.distinct_records(_store(spark, folder))


def store_conflicting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids stored with more than one different content."""
    return S.conflicting_ids(_store(spark, folder))


def upsert_latest(updates: DataFrame, target: str) -> DataFrame:
    """Merge ``updates`` into the current-state table at ``target`` and return it.

    The table keeps one row per event id, the latest received version. A merge
    writes only its own rows, as a new numbered folder (``target/v=N``) that counts
    once it is finished; readers put the folders together. Merging the same rows
    again changes nothing. One merge or compaction runs at a time.
    """
    spark = updates.sparkSession
    _, following = finished_versions(spark, target)
    own = S.latest_per_id(updates.select(*S.STORE_COLUMNS))
    own.write.mode("errorifexists").parquet(f"{target}/v={following}")
    return merged_events(spark, target)


def merged_events(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table at ``target``, from its last compaction on."""
    merges, _ = finished_versions(spark, target)
    whole, _ = version_numbers(spark, f"{target}/whole")
    folders = [f"{target}/v={v}" for v in merges if v >= whole]
    rows = spark.read.parquet(*folders)
    return rows if len(folders) == 1 else S.latest_per_id(rows)


def compact_merges(spark: SparkSession, target: str) -> DataFrame:
    """Write the merged table as one folder, so that readers need no earlier one."""
    _, following = finished_versions(spark, target)
    merged_events(spark, target).write.mode("errorifexists").parquet(f"{target}/v={following}")
    # Only now may readers pass over the earlier folders.
    spark.range(1).write.mode("errorifexists").parquet(f"{target}/whole/v={following}")
    return merged_events(spark, target)


def store_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state event table: the latest received version of each id."""
    events = _store(spark, folder)
    return upsert_latest(events, f"{run_folder(spark, 'current-events')}/table")


def lateness_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows by the gap between event time and receipt."""
    events = _store(spark, folder)
    counts = events.groupBy(S.lateness_bucket(S.receipt_gap_micros()).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy())
    # The window runs over at most six bucket rows.
    return counts.withColumn("share", F.col("n_rows") / total)


def hourly_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events per one-hour event-time window and allowed type."""
    events = S.allowed_types(
        _store(spark, folder).filter(F.col("event_time").isNotNull()),
        tables.event_types(spark, folder),
    )
    return (
        events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        )
        .select(F.col("w.start").alias("window_start"), "event_type", "n", "units")
    )


def _users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, folder).filter(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    ).select(F.to_date("event_time").alias("day"), "user_id")


def distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users per UTC event day."""
    return _users_by_day(spark, folder).groupBy("day").agg(
        F.count_distinct("user_id").alias("n_users")
    )


def approx_distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per UTC event day (HyperLogLog++, 1% error)."""
    return _users_by_day(spark, folder).groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("double").alias("n_users_est")
    )


def top_users_by_events(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most stored events."""
    events = _store(spark, folder)
    total = events.agg(F.count(F.lit(1)).alias("total"))
    per_user = (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    order = [F.desc("n_rows"), F.asc("user_id")]
    top = per_user.orderBy(*order).limit(10)
    # At most ten rows reach the numbering window and the one-row join.
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .join(F.broadcast(total), how="inner")
        .select("rank", "user_id", "n_rows", (F.col("n_rows") / F.col("total")).alias("share"))
    )


def approx_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile receipt lag per allowed type."""
    events = S.allowed_types(
        _store(spark, folder).filter(F.col("event_time").isNotNull()),
        tables.event_types(spark, folder),
    )
    lag = S.receipt_gap_micros().cast("double") / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10000)
    return (
        events.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select(
            "event_type",
            "n_rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def current_events(spark: SparkSession, folder: str) -> DataFrame:
    """The latest received version of each stored event id.

    Business reports count these, so a re-sent or corrected record is
    counted once, in its newest form.
    """
    return S.latest_per_id(_store(spark, folder))


def revenue_by_category_day(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, units and revenue per UTC event day and catalog category.

    Only the current version of each event counts, and only purchases of
    known products with a time and a positive quantity. Prices and
    categories are the catalog's; revenue is exact decimal money, and
    purchases of products without a list price are counted in
    ``n_unpriced`` and left out of ``revenue``.
    """
    purchases = current_events(spark, folder).filter(
        (F.col("event_type") == "purchase")
        & F.col("event_time").isNotNull()
        & (F.col("quantity") >= 1)
    )
    priced = S.enrich_with_catalog(purchases, tables.product_catalog(spark, folder))
    amount = F.col("price").cast("decimal(18,2)") * F.col("quantity")
    return priced.groupBy(F.to_date("event_time").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(amount).cast("decimal(38,2)").alias("revenue"),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"),
    )


def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users and events per UTC event day at each step of the shop funnel.

    The steps are the allowed event types in their position order, from the
    page view to the delivery. ``step_rate`` is the share of the day's
    page-viewing users (position 0) that reached the step; ``n_users`` also
    counts users who viewed no page that day. Users are first
    reduced to one row per day, step and user (combined map-side, so a hot
    user costs one row per task), then counted per day and step.
    """
    steps = dimension(tables.event_types(spark, folder), "event_type").select(
        "event_type", "position"
    )
    events = (
        current_events(spark, folder)
        .filter(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .join(steps, "event_type")
    )
    per_user = events.groupBy(
        F.to_date("event_time").alias("day"), "position", "event_type", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    viewed = per_user.where("position = 0").select("day", "user_id", F.lit(True).alias("viewed"))
    counts = (
        per_user.join(viewed, ["day", "user_id"], "left")
        .groupBy("day", "position", "event_type")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.sum("n").alias("n_events"),
            F.count("viewed").alias("n_viewers"),
        )
    )
    # At most one row per allowed type reaches each day's window.
    viewers = F.max(F.when(F.col("position") == 0, F.col("n_users"))).over(
        Window.partitionBy("day")
    )
    return counts.withColumn("step_rate", F.col("n_viewers") / viewers).drop("n_viewers")


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the current stored events: a user's events split at
    pauses of more than 30 minutes, one row per session with its span,
    events, cart adds and purchases."""
    return session_summary(current_events(spark, folder))


def cart_abandonment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of session start: sessions, sessions with cart adds, and
    abandoned ones (cart adds but no purchase), with the abandonment rate."""
    has_cart = F.col("n_cart_adds") > 0
    return (
        user_sessions(spark, folder)
        .groupBy(F.to_date("session_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.count_if(has_cart).alias("n_cart_sessions"),
            F.count_if(has_cart & (F.col("n_purchases") == 0)).alias("n_abandoned"),
        )
        .withColumn(
            "abandonment_rate",
            F.col("n_abandoned") / F.nullif(F.col("n_cart_sessions"), F.lit(0)),
        )
    )


# ---------------------------------------------------------------- reference SQL
#
# The same results stated in plain SQL over the tables registered as views
# by name (``shop_events``, ``product_catalog``, ``event_types``), for
# checking the jobs with an independent engine. Times are read as UTC.

ENRICH_STORE_WITH_CATALOG_SQL = """
SELECT e.event_id, e.user_id, e.product_id, c.product_name, e.event_type,
       e.event_time, c.price, e.quantity, c.category, e.received_at
FROM shop_events e JOIN product_catalog c ON e.product_id = c.product_id
"""

CHECK_STORE_ROWS_SQL = """
SELECT e.event_id, e.received_at, f.missing_field, f.bad_quantity, f.bad_event_type,
       f.unknown_product, f.name_mismatch, f.category_mismatch,
       (f.missing_field OR f.bad_quantity OR f.bad_event_type OR f.unknown_product
        OR f.name_mismatch OR f.category_mismatch) AS is_invalid
FROM shop_events e
LEFT JOIN event_types t ON e.event_type = t.event_type
LEFT JOIN product_catalog c ON e.product_id = c.product_id,
LATERAL (SELECT
    (e.user_id IS NULL OR e.product_id IS NULL OR e.product_name IS NULL
     OR e.event_type IS NULL OR e.event_time IS NULL OR e.price IS NULL
     OR e.quantity IS NULL OR e.category IS NULL) AS missing_field,
    COALESCE(e.quantity < 1, TRUE) AS bad_quantity,
    t.event_type IS NULL AS bad_event_type,
    c.product_id IS NULL AS unknown_product,
    (c.product_id IS NOT NULL AND e.product_name IS DISTINCT FROM c.product_name) AS name_mismatch,
    (c.product_id IS NOT NULL AND e.category IS DISTINCT FROM c.category) AS category_mismatch
) f
"""

STORE_DISTINCT_RECORDS_SQL = """
SELECT event_id, user_id, product_id, product_name, event_type, event_time, price,
       quantity, category, received_at, COUNT(*) AS n_copies
FROM shop_events
GROUP BY event_id, user_id, product_id, product_name, event_type, event_time, price,
         quantity, category, received_at
"""

STORE_CONFLICTING_IDS_SQL = """
WITH versions AS (
    SELECT event_id, received_at, COUNT(*) AS n
    FROM shop_events
    GROUP BY event_id, user_id, product_id, product_name, event_type, event_time, price,
             quantity, category, received_at
)
SELECT event_id, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS n_versions,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM versions GROUP BY event_id HAVING COUNT(*) > 1
"""

STORE_UPSERT_LATEST_SQL = """
SELECT event_id, user_id, product_id, product_name, event_type, event_time, price,
       quantity, category, received_at
FROM shop_events
QUALIFY ROW_NUMBER() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC, user_id DESC NULLS LAST, product_id DESC NULLS LAST,
             product_name DESC NULLS LAST, event_type DESC NULLS LAST,
             event_time DESC NULLS LAST, price DESC NULLS LAST,
             quantity DESC NULLS LAST, category DESC NULLS LAST) = 1
"""

LATENESS_BUCKETS_SQL = """
WITH gaps AS (
    SELECT epoch_us(received_at) - epoch_us(event_time) AS gap FROM shop_events
), buckets AS (
    SELECT CASE WHEN gap IS NULL THEN 'unknown'
                WHEN gap < 0 THEN 'ahead'
                WHEN gap < 5000000 THEN '0-5s'
                WHEN gap <= 45000000 THEN '5-45s'
                WHEN gap < 3600000000 THEN '45s-1h'
                ELSE '1h+' END AS bucket
    FROM gaps
)
SELECT bucket, COUNT(*) AS n_rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM buckets GROUP BY bucket
"""

HOURLY_TYPE_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, event_type,
       COUNT(*) AS n, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM shop_events
WHERE event_time IS NOT NULL AND event_type IN (SELECT event_type FROM event_types)
GROUP BY 1, 2
"""

DISTINCT_USERS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, COUNT(DISTINCT user_id) AS n_users
FROM shop_events
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1
"""

TOP_USERS_BY_EVENTS_SQL = """
WITH per_user AS (
    SELECT user_id, COUNT(*) AS n_rows FROM shop_events
    WHERE user_id IS NOT NULL GROUP BY user_id
), total AS (SELECT COUNT(*) AS total FROM shop_events)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, user_id) AS INTEGER) AS rank,
       user_id, n_rows, n_rows / total AS share
FROM per_user, total
ORDER BY rank LIMIT 10
"""

REVENUE_BY_CATEGORY_DAY_SQL = f"""
WITH current AS ({STORE_UPSERT_LATEST_SQL})
SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS day, c.category,
       COUNT(*) AS n_purchases, CAST(SUM(e.quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(c.price AS DECIMAL(18,2)) * e.quantity) AS DECIMAL(38,2)) AS revenue,
       COUNT(*) FILTER (WHERE c.price IS NULL) AS n_unpriced
FROM current e JOIN product_catalog c ON e.product_id = c.product_id
WHERE e.event_type = 'purchase' AND e.event_time IS NOT NULL AND e.quantity >= 1
GROUP BY 1, 2
"""

DAILY_FUNNEL_SQL = f"""
WITH current AS ({STORE_UPSERT_LATEST_SQL}), reached AS (
    SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS day, t.position, e.event_type, e.user_id
    FROM current e JOIN event_types t ON e.event_type = t.event_type
    WHERE e.event_time IS NOT NULL AND e.user_id IS NOT NULL
), steps AS (
    SELECT day, position, event_type,
           COUNT(DISTINCT user_id) AS n_users, COUNT(*) AS n_events,
           COUNT(DISTINCT user_id) FILTER (WHERE (day, user_id) IN (
               SELECT (day, user_id) FROM reached WHERE position = 0)) AS n_viewers
    FROM reached GROUP BY 1, 2, 3
)
SELECT day, position, event_type, n_users, n_events,
       n_viewers / MAX(CASE WHEN position = 0 THEN n_users END) OVER (PARTITION BY day)
           AS step_rate
FROM steps
"""

USER_SESSIONS_SQL = f"""
WITH current AS ({STORE_UPSERT_LATEST_SQL}), timed AS (
    SELECT user_id, event_time, event_type, epoch_us(event_time) AS t
    FROM current WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN LAG(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                     OR t - LAG(t) OVER (PARTITION BY user_id ORDER BY t) > 1800000000
                   THEN 1 ELSE 0 END AS start
    FROM timed
), numbered AS (
    SELECT *, SUM(start) OVER (PARTITION BY user_id ORDER BY t
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no,
       MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS n_cart_adds,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM numbered GROUP BY user_id, session_no
"""

CART_ABANDONMENT_BY_DAY_SQL = f"""
WITH sessions AS ({USER_SESSIONS_SQL})
SELECT CAST(timezone('UTC', session_start) AS DATE) AS day, COUNT(*) AS n_sessions,
       COUNT(*) FILTER (WHERE n_cart_adds > 0) AS n_cart_sessions,
       COUNT(*) FILTER (WHERE n_cart_adds > 0 AND n_purchases = 0) AS n_abandoned,
       COUNT(*) FILTER (WHERE n_cart_adds > 0 AND n_purchases = 0)
           / NULLIF(COUNT(*) FILTER (WHERE n_cart_adds > 0), 0) AS abandonment_rate
FROM sessions GROUP BY 1
"""
