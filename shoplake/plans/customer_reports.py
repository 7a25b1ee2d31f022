"""Jobs about the users of the shop, over the typed event store.

Each function takes a Spark session and a data folder holding the
``shop_events`` and ``product_catalog`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.recommendations import recommendations
from shoplake.session import prepare_session, run_folder
from shoplake.sources import tables


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten products for each user that are new to them, best first."""
    prepare_session(spark)
    return recommendations(
        tables.shop_events(spark, folder),
        tables.product_catalog(spark, folder),
        run_folder(spark, "recommendations"),
    )


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each first week came back in every later week.

    Weeks begin on Monday, 00:00 UTC. Users are first reduced to one row per week,
    so neither repeated rows nor a very active user weigh on a task.
    """
    prepare_session(spark)
    weeks = (
        tables.shop_events(spark, folder)
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", F.to_date(F.date_trunc("week", "event_time")).alias("week"))
        .distinct()
    )
    first = F.min("week").over(Window.partitionBy("user_id"))
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    # Everybody is active in their first week.
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("n_active"))).over(
        Window.partitionBy("cohort_week")
    )
    return active.withColumn("cohort_size", size).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("share"),
    )


# ---------------------------------------------------------------- reference SQL
#
# The same results stated in plain SQL over the tables registered as views
# by name, for checking the jobs with an independent engine.

RECOMMEND_PRODUCTS_SQL = """
WITH held AS (
    SELECT DISTINCT e.user_id, e.product_id
    FROM shop_events e JOIN product_catalog c ON e.product_id = c.product_id
    WHERE e.user_id IS NOT NULL
), holders AS (
    SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id
), likeness AS (
    SELECT a.product_id, b.product_id AS other,
           COUNT(*) / SQRT(ANY_VALUE(m.n) * ANY_VALUE(n.n)) AS likeness
    FROM held a JOIN held b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    JOIN holders m ON a.product_id = m.product_id
    JOIN holders n ON b.product_id = n.product_id
    GROUP BY a.product_id, b.product_id
), scores AS (
    SELECT h.user_id, l.other AS product_id, ROUND(SUM(l.likeness), 6) AS score
    FROM held h JOIN likeness l ON h.product_id = l.product_id
    WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.user_id = h.user_id AND o.product_id = l.other)
    GROUP BY h.user_id, l.other
)
SELECT user_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS position,
       product_id, score
FROM scores WHERE score > 0
QUALIFY position <= 10
"""

USER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, CAST(DATE_TRUNC('week', event_time) AS DATE) AS week
    FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), firsts AS (
    SELECT user_id, MIN(week) AS cohort_week FROM active GROUP BY user_id
), sizes AS (
    SELECT cohort_week, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size,
       COUNT(*) AS n_active, COUNT(*) / cohort_size AS share
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""
