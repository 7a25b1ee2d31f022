"""Mixing sources to target weights by entropy balancing.

Each source has a target of words. Among all ways to meet it, the document
rates closest to one (in relative entropy) are exponential in the document's
size: ``rate = min(3, exp(tilt * size / mean size))``, with one tilt per source.
The tilts solve the convex dual problem by Newton steps. Every step is a Spark
aggregation over the histogram of document sizes, so its cost does not grow
with the number of documents.

Rates then become whole copies. Sizes are rounded from the longest to the
shortest, each making up for what the longer ones left over, so a source ends
within about half of its shortest texts of the target where its documents
allow it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: No document, and so no source, is taken more often.
MOST_COPIES = 3
#: Newton steps end when every source is this close to its target.
TOLERANCE = 1e-4
MOST_STEPS = 60
#: Documents of one source and size are numbered in parts of about this many.
PART_ROWS = 100_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, place, source_size, target`` from rows ``source, size``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again. They
    share all words by weight, but none above three times its own; what is left
    over goes to the others by weight.
    """
    everything, in_order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", (F.col("place") - 1) % 3 + 1)
        .withColumn("most", F.col("source_size") * MOST_COPIES)
    )
    # By how soon they are full: a source is full if its ``most`` is below what
    # a unit of weight gets once the sources before it are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return weighed.withColumn("level", left / weights).select(
        "source",
        "place",
        "source_size",
        F.least(
            F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")
        ).alias("target"),
    )


def _rate(tilt, size, mean):
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * size / mean, F.lit(2.0))))


def solve_tilts(histogram: DataFrame, targets: DataFrame, scratch: Scratch) -> DataFrame:
    """``place, tilt, mean`` of every source whose target is above zero.

    Newton's step is taken where it stays between the bounds known so far, and
    the middle of them elsewhere.
    """
    means = histogram.groupBy("place").agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"),
    )
    # Beyond these bounds every document has its highest or nearly no rate.
    state = scratch.keep_small(
        targets.where("target > 0")
        .join(means, "place")
        .select(
            "place",
            "target",
            "mean",
            F.lit(0.0).alias("tilt"),
            (-60 * F.col("mean") / F.col("shortest")).alias("low"),
            (2 * F.col("mean") / F.col("shortest")).alias("high"),
            F.lit(1.0).alias("miss"),
        ),
        "tilts-0",
    )
    for step in range(1, MOST_STEPS + 1):
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < MOST_COPIES, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = (
            histogram.join(state.select("place", "tilt", "mean"), "place")
            .groupBy("place")
            .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        )
        gap = F.col("target") - F.col("words")
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("tilt"))
        # Newton's step for equal logarithms, which are nearly linear in the tilt.
        newton = F.col("tilt") + F.ln(F.col("target") / F.col("words")) * F.col(
            "words"
        ) / F.when(F.col("slope") > 0, F.col("slope"))
        close = F.abs(gap) <= TOLERANCE * F.col("target")
        state = scratch.keep_small(
            state.join(sums, "place").select(
                "place",
                "target",
                "mean",
                F.when(close, F.col("tilt"))
                .when((newton > low) & (newton < high), newton)
                .otherwise((low + high) / 2)
                .alias("tilt"),
                low.alias("low"),
                high.alias("high"),
                (F.abs(gap) / F.col("target")).alias("miss"),
            ),
            f"tilts-{step}",
        )
        scratch.drop(f"tilts-{step - 1}")
        if not state.where(F.col("miss") > TOLERANCE).limit(1).count():
            break
    return state.select("place", "tilt", "mean")


def _round_source(groups: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size that documents of one source have."""
    groups = groups.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, n, rate in zip(groups["size"], groups["n"], groups["rate"]):
        owed += n * size * rate
        fewest, most = n * np.floor(rate), n * min(MOST_COPIES, np.floor(rate) + 1)
        taken = int(np.clip(np.rint(owed / size), fewest, most)) if size else int(n)
        owed -= taken * size
        copies.append(taken)
    return groups.assign(group_copies=copies)[["place", "size", "n", "group_copies"]]


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, taken, copies`` for every row
    of ``docs``: words in the text, words and target of its source, words that
    the mix takes (``copies * size``). Null texts have no words; texts without
    words are taken once. A null source is a source. Repeated rows are documents
    of their own; null ``doc_id`` is allowed; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    counted = scratch.keep(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = scratch.keep_small(source_targets(counted), "targets")
    placed = (
        counted.alias("d")
        .join(targets.alias("t"), F.expr("d.source <=> t.source"))
        .select("doc_id", "size", "place", "source_size", "target")
    )
    histogram = scratch.keep_small(
        placed.groupBy("place", "size").agg(F.count("*").alias("n")), "histogram"
    )
    tilts = solve_tilts(histogram, targets, scratch)
    rates = histogram.join(tilts, "place", "left").select(
        "place",
        "size",
        "n",
        F.coalesce(_rate(F.col("tilt"), F.col("size"), F.col("mean")), F.lit(0.0)).alias("rate"),
    )
    # One row per size, so a source's rows grow with its longest text only.
    rounded = scratch.keep_small(
        rates.groupBy("place").applyInPandas(
            _round_source, "place int, size long, n long, group_copies long"
        ),
        "rounded",
    )
    # Documents of one size take turns: everyone gets the even share, and the
    # first few one more. Of a very common size, each part counts its own turns
    # and adds the rows of the parts before it.
    parts = F.floor(F.col("n") / PART_ROWS) + 1
    dealt = placed.join(rounded, ["place", "size"]).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), parts)
    )
    part = ["place", "size", "part"]
    earlier = Window.partitionBy("place", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.where(F.col("n") >= PART_ROWS)
        .groupBy(part)
        .agg(F.count("*").alias("rows"))
        .select(*part, F.sum("rows").over(earlier).alias("start"))
    )
    turn = F.row_number().over(Window.partitionBy(part).orderBy(F.xxhash64("doc_id"), "doc_id"))
    even = F.floor(F.col("group_copies") / F.col("n"))
    more = F.col("turn") + F.coalesce("start", F.lit(0)) <= F.col("group_copies") - even * F.col("n")
    copies = even + F.when(more, 1).otherwise(0)
    return (
        dealt.withColumn("turn", turn)
        .join(starts, part, "left")
        .withColumn("copies", copies.cast("long"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it.

    Rows without a ``doc_id`` stay as they are. If rows share a ``doc_id``, all
    are taken as often as the one taken most.
    """
    copies = (
        mix_sources(docs)
        .where("doc_id is not null")
        .groupBy(F.col("doc_id").alias("__mixed_id"))
        .agg(F.max("copies").cast("int").alias("__copies"))
    )
    return (
        docs.join(copies, docs["doc_id"] == F.col("__mixed_id"), "left")
        .withColumn("__copy", F.explode(F.expr("array_repeat(0, coalesce(__copies, 1))")))
        .drop("__mixed_id", "__copies", "__copy")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mix_sources(read_table(spark, folder, "documents"))
