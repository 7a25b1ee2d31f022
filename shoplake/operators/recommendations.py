"""Products for users, judged by what users with the same products have.

The likeness of two products is the number of users who have both, over the
square root of the product of how many have each. A product's score for a user
is the sum of its likeness to all products the user has.

Users with the same products get the same scores. So users are first reduced to
the distinct sets of products they have, and each set is paired and scored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.lookup import dimension
from shoplake.plans.staging import stage

#: Products of one set that a task pairs with all others of the set at once.
SLICE = 1000
#: Scores that one task adds up at once, about. All of them are held in its memory.
TASK_SCORES = 1_000_000


def products_of_users(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id`` and the sorted ``products`` of the catalog that each user has."""
    known = dimension(catalog, "product_id").select("product_id")
    held = (
        events.where(F.col("user_id").isNotNull())
        .join(known, "product_id", "left_semi")
        .select("user_id", "product_id")
        .distinct()
    )
    return held.groupBy("user_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )


def product_likeness(sets: DataFrame, work: str) -> DataFrame:
    """``product_id``, ``other`` and ``likeness`` of all products held together.

    ``sets`` has distinct ``products`` and the number ``n_users`` who have them.
    Every product is here with itself too. Large sets are paired by several tasks.
    """
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(SLICE))
    slices = F.explode(F.transform(starts, lambda i: F.slice("products", i, SLICE)))
    common = (
        sets.select("n_users", "products", slices.alias("some"))
        .repartition("products", "some")
        .select("n_users", "products", F.explode("some").alias("product_id"))
        .select("n_users", "product_id", F.explode("products").alias("other"))
        .groupBy("product_id", "other")
        .agg(F.sum("n_users").alias("n_common"))
    )
    common = stage(common, f"{work}/common")
    holders = common.where(F.col("product_id") == F.col("other"))
    of_one = holders.select("product_id", F.col("n_common").cast("double").alias("_one"))
    of_other = holders.select("other", F.col("n_common").cast("double").alias("_other"))
    return (
        common.join(of_one, "product_id")
        .join(of_other, "other")
        .select(
            "product_id",
            "other",
            (F.col("n_common") / F.sqrt(F.col("_one") * F.col("_other"))).alias("likeness"),
        )
    )


def scoring_tasks(sets: DataFrame, likeness: DataFrame) -> int:
    """Tasks among which the sets are dealt, so that each holds ``TASK_SCORES``.

    A set gets about as many scores as a product has others that are like it.
    """
    pairs, products = likeness.agg(
        F.count(F.lit(1)), F.count_if(F.col("product_id") == F.col("other"))
    ).first()
    scores = sets.count() * pairs // max(products, 1)
    return max(sets.sparkSession.sparkContext.defaultParallelism, -(-scores // TASK_SCORES))


def recommendations(events: DataFrame, catalog: DataFrame, work: str, top: int = 10) -> DataFrame:
    """Up to ``top`` products that are new to each user, best first.

    Columns: ``user_id``, ``position`` from 1, ``product_id`` and ``score``, which
    is rounded to 6 decimals. Equal scores are ordered by product. Events without
    a user or of products that the catalog lacks don't count; repeated ones count
    once. ``work`` is a new folder for intermediate tables.
    """
    users = stage(products_of_users(events, catalog), f"{work}/users")
    sets = stage(
        users.groupBy("products").agg(
            F.count(F.lit(1)).alias("n_users"), F.min("user_id").alias("set_id")
        ),
        f"{work}/sets",
    )
    # Once written, Spark knows its size and can plan for it.
    likeness = stage(product_likeness(sets, work), f"{work}/likeness")
    # The table of sets is small, and yet each gives a score to most of the catalog.
    scores = (
        sets.repartition(scoring_tasks(sets, likeness), "set_id")
        .select("set_id", F.explode("products").alias("product_id"))
        .join(likeness, "product_id")
        .groupBy("set_id", "other")
        .agg(
            F.round(F.sum("likeness"), 6).alias("score"),
            F.bool_or(F.col("product_id") == F.col("other")).alias("held"),
        )
        .where(~F.col("held") & (F.col("score") > 0))
    )
    # A set's window has at most one row per product of the catalog.
    best = Window.partitionBy("set_id").orderBy(F.desc("score"), F.asc("other"))
    chosen = scores.withColumn("position", F.row_number().over(best).cast("int")).where(
        F.col("position") <= top
    )
    return (
        users.join(sets.select("products", "set_id"), "products")
        .join(chosen, "set_id")
        .select("user_id", "position", F.col("other").alias("product_id"), "score")
    )
