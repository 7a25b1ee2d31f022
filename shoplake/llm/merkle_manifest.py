"""A manifest of hashes that shows whether a table's rows are what they were.

Every row is hashed to a leaf. The leaves of a language, in order of ``doc_id``,
are hashed together in runs of ``WIDTH``, the results likewise, and so on up to
one hash, the language's subroot; the subroots make the root in the same way. With
the hashes beside its own on every level, its path, a row is checked against the
root alone.

Each level is a table of numbered nodes. Windows of fixed offsets give a node the
other nodes of its run, and the first node of each run makes the parent. A window
spans a block of whole runs, so that a language with most of the rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

#: Consecutive nodes that are hashed together.
WIDTH = 8
#: Nodes that one window spans: whole runs on every level.
BLOCK = WIDTH**5
#: The columns that a row's leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PARTITION_BITS = 33


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of ``values``, each after its length in bytes; nulls are ``-``."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)).cast("binary"), 256)


def numbered(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with their ``place`` in ascending ``order``, nulls first, from 0.

    Rows are sorted in ranges; only the ranges are counted in one place.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = scratch.keep(ranged.withColumn("_id", F.monotonically_increasing_id()), name)
    part = F.shiftright("_id", _PARTITION_BITS).alias("_part")
    parts = ranged.groupBy(part).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        ranged.withColumn("_part", part)
        .join(parts, "_part")
        .withColumn("place", F.col("_id") + F.col("_shift"))
        .drop("_id", "_part", "_shift")
    )


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` and the hashes of their runs to the ``left`` and ``right`` of them."""
    slot = F.col("place") % WIDTH
    run = F.least(F.lit(WIDTH), F.col("n") - F.col("place") + slot)
    block = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    return nodes.withColumns(
        {
            "left": F.concat_ws(
                "", *[F.when(slot >= j, F.lag("hash", j).over(block)) for j in range(WIDTH - 1, 0, -1)]
            ),
            "right": F.concat_ws(
                "", *[F.when(slot + j < run, F.lead("hash", j).over(block)) for j in range(1, WIDTH)]
            ),
        }
    )


def _parent(place: str) -> Column:
    return F.floor(F.col(place) / WIDTH).cast("long")


def hash_levels(nodes: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """All levels over ``nodes``, which are the first.

    Nodes have ``tree``, ``place`` in it from 0, ``n`` nodes of that tree on this
    level, and ``hash``. A tree's highest level is that where ``n`` is 1.
    """
    most = nodes.agg(F.max("n")).first()[0] or 1
    levels = []
    while True:
        levels.append(scratch.keep(_with_siblings(nodes), f"{name}-{len(levels)}"))
        if most == 1:
            return levels
        most = -(-most // WIDTH)
        nodes = levels[-1].where((F.col("n") > 1) & (F.col("place") % WIDTH == 0)).select(
            "tree",
            _parent("place").alias("place"),
            F.ceil(F.col("n") / WIDTH).cast("long").alias("n"),
            F.sha2(F.concat("hash", "right").cast("binary"), 256).alias("hash"),
        )


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and the ``root`` of each."""
    tops = [level.where("n = 1").select("tree", F.col("hash").alias("root")) for level in levels]
    roots = tops[0]
    for top in tops[1:]:
        roots = roots.unionByName(top)
    return roots


def with_paths(levels: list[DataFrame], above: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The first of ``levels`` with each node's ``path``, from its run upwards.

    ``above`` has for every ``tree`` the ``path`` that follows its root, and columns
    that all its nodes get too.
    """
    others = [c for c in above.columns if c not in ("tree", "path")]
    found = None
    for number in reversed(range(len(levels))):
        level = levels[number]
        nodes = level.where("n = 1").join(above, "tree")
        if found is not None:
            upper = found.select("tree", F.col("place").alias("_parent"), F.col("path").alias("_upper"), *others)
            inner = level.where("n > 1").withColumn("_parent", _parent("place")).join(upper, ["tree", "_parent"])
            path = F.concat(F.array(F.struct("left", "right")), F.col("_upper"))
            nodes = nodes.unionByName(inner.withColumn("path", path).drop("_parent", "_upper"))
        found = nodes.drop("left", "right")
        if number:
            found = scratch.keep(found, f"{name}-paths-{number}")
    return found


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives with the hashes on its ``path``."""
    return F.aggregate(
        path, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]).cast("binary"), 256)
    )


def merkle_paths(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``subroot``, the ``root`` and the ``path`` between.

    ``leaves`` has ``lang``, ``doc_id`` and ``leaf``; other columns are kept, unless
    named as those that this adds. Null languages are a language of their own, the
    first. Rows that share a ``doc_id``, or have none, are ordered by their leaf. An
    empty table has no root and gives no row.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    rows = numbered(leaves, ["lang", "doc_id", "leaf"], scratch, "rows").withColumnRenamed("place", "_at")
    trees = numbered(
        rows.groupBy("lang").agg(F.min("_at").alias("_start"), F.count("*").alias("n")),
        ["lang"], scratch, "trees",
    ).select(F.col("lang").alias("_lang"), "_start", "n", F.col("place").alias("tree"))
    nodes = rows.join(trees, F.col("lang").eqNullSafe(F.col("_lang"))).withColumns(
        {"place": F.col("_at") - F.col("_start"), "hash": F.col("leaf")}
    )
    levels = hash_levels(nodes.drop("_at", "_start", "_lang"), scratch, "level")
    subroots = scratch.keep(tree_roots(levels), "subroots")
    above = hash_levels(
        subroots.select(
            F.lit(0).cast("long").alias("tree"),
            F.col("tree").alias("place"),
            F.lit(subroots.count()).cast("long").alias("n"),
            F.col("root").alias("hash"),
        ),
        scratch, "top",
    )
    no_path = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    tops = with_paths(above, tree_roots(above).withColumn("path", no_path), scratch, "top")
    tops = scratch.keep(
        tops.select(F.col("place").alias("tree"), F.col("hash").alias("subroot"), "root", "path"), "tops"
    )
    return with_paths(levels, tops, scratch, "level").drop("tree", "place", "n", "hash")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents``, and a check of rows against it.

    To show what a check finds, texts are lower-cased (A-Z only) where 3 divides the
    CRC-32 of ``doc_id``. ``verified`` tells whether the row still gives the root.
    """
    docs = read_table(spark, folder, "documents").select(*LEAF_COLUMNS)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    touched = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    now = F.when(touched, F.translate("text", upper, lower)).otherwise(F.col("text"))
    leaves = docs.select(
        "lang",
        "doc_id",
        leaf_hash(*map(F.col, LEAF_COLUMNS)).alias("leaf"),
        F.when(touched, leaf_hash(*map(F.col, LEAF_COLUMNS[:-1]), now)).alias("changed_leaf"),
    )
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return (
        merkle_paths(leaves)
        .withColumn("folded_root", folded_root(F.coalesce("changed_leaf", "leaf"), F.col("path")))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            F.sha2(beside.cast("binary"), 256).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
