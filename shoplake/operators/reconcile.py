"""Comparing the lines that were sent with those that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json_fields import strip_byte_order_mark


def unequal_counts(sent: DataFrame, arrived: DataFrame) -> DataFrame:
    """Texts that were not sent and received equally often.

    Both tables have a column ``raw``. Columns: ``raw``, ``n_sent``, ``n_arrived``
    (0 where a side lacks the text). One leading byte-order mark is not part of a
    text; everything else is. Null lines are compared like any other text.

    Lines are counted by their SHA-256, since most texts need not leave the task
    that read them; only those that differ are then looked up.
    """
    text = strip_byte_order_mark(F.col("raw"))

    def side(lines: DataFrame, is_sent: int) -> DataFrame:
        return lines.select(text.alias("raw"), F.lit(is_sent).alias("_sent")).withColumn(
            "_digest", F.coalesce(F.sha2(F.col("raw").cast("binary"), 256), F.lit(""))
        )

    lines = side(sent, 1).unionByName(side(arrived, 0))
    differing = (
        lines.groupBy("_digest")
        .agg(
            F.sum("_sent").alias("n_sent"),
            F.sum(1 - F.col("_sent")).alias("n_arrived"),
        )
        .where(F.col("n_sent") != F.col("n_arrived"))
    )
    texts = (
        lines.join(differing.select("_digest"), "_digest", "left_semi")
        .groupBy("_digest")
        .agg(F.any_value("raw").alias("raw"))
    )
    return differing.join(texts, "_digest").select("raw", "n_sent", "n_arrived")
