"""Jobs about how and what producers deliver to the raw zone.

Each function takes a Spark session and a data folder holding the ``event_log``,
``product_catalog`` and ``event_types`` tables. A file's landing time is the
latest ``landed_at`` of all its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import json_fields as J
from shoplake.plans.log_audit import flagged_lines, lines_of
from shoplake.plans.staging import stage
from shoplake.session import run_folder


def event_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How many of an event day's valid events had landed after each landing day.

    Events are counted by file and day first. Those of files without a landing
    time are left out.
    """
    flagged = flagged_lines(spark, folder)
    by_file = flagged.groupBy(
        "source_file",
        F.when(~F.col("is_invalid"), F.to_date("event_time")).alias("event_date"),
    ).agg(F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("landed_at"))
    landed = F.max("landed_at").over(Window.partitionBy("source_file"))
    days = (
        by_file.withColumn("landed_date", F.to_date(landed))
        .where(F.col("event_date").isNotNull() & F.col("landed_date").isNotNull())
        .groupBy("event_date", "landed_date")
        .agg(F.sum("n").alias("n_new"))
    )
    day = Window.partitionBy("event_date")
    so_far = day.orderBy("landed_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "event_date",
        "landed_date",
        "n_new",
        F.sum("n_new").over(so_far).alias("n_so_far"),
        (F.sum("n_new").over(so_far) / F.sum("n_new").over(day)).alias("share_so_far"),
    )


def profile_log_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level key of the landed JSON objects, by the type of its values.

    Lines are parsed once and counted by file, key and type; all figures follow
    from those counts. Keys are compared as JSON reads them, escapes decoded, and
    one written twice in an object counts with its last value.
    """
    doc, malformed = J.parse_object(F.col("raw"))
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    # A line without keys keeps one row, so that its file and itself are counted.
    values = (
        lines_of(spark, folder)
        .select("source_file", "landed_at", malformed.alias("malformed"), fields.alias("fields"))
        .select(
            "source_file", "landed_at", "malformed",
            F.posexplode_outer("fields").alias("place", "field_name", "value"),
        )
        .withColumn("kind", J.kind(F.col("value")))
    )
    first_of_line = ~F.col("malformed") & (F.coalesce("place", F.lit(0)) == 0)
    counts = stage(
        values.groupBy("source_file", "field_name", J.json_type(F.col("kind")).alias("json_type")).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(first_of_line).alias("n_objects"),
            F.max(F.char_length(J.as_string(F.col("value"), F.col("kind")))).alias("max_chars"),
            F.max("landed_at").alias("landed_at"),
        ),
        f"{run_folder(spark, 'log-keys')}/counts",
    )
    files = counts.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    objects = counts.agg(F.sum("n_objects").alias("n_objects"))
    profile = (
        counts.where(F.col("field_name").isNotNull())
        .drop("landed_at", "n_objects")
        .join(files, "source_file")
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count(F.lit(1)).alias("n_files"),
            F.max("max_chars").cast("bigint").alias("max_chars"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    # The joined table has one row.
    return profile.join(F.broadcast(objects)).select(
        "field_name",
        "json_type",
        "n_lines",
        (F.col("n_lines") / F.col("n_objects")).alias("share"),
        "n_files",
        "max_chars",
        "first_landed_at",
        "last_landed_at",
    )
