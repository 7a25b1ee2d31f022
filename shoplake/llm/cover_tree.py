"""All pairs of near-equal vectors, by traversing two cover trees at once.

Lengths do not matter for a cosine, so vectors are points on the unit sphere
and "cosine of at least c" is "distance of at most sqrt(2 - 2c)". A cover tree
nests balls whose radii halve from level to level. Two balls whose centres are
farther apart than their covering radii and that distance hold no pair; only
the others are opened, down to the points. The result is exact.

Spark builds the top of the tree. Points of a label go to the nearest of a few
centres drawn from them, about as many as the root of their number. A task then
joins two such cells, with those points only that the other cell's covering
radius lets come near, and that are near enough to the plane halfway between the
two centres, which parts the cells. Equal vectors are one point with a count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components, smallest_reachable
from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

LEAST_COSINE = 0.98
#: A label of n points has about sqrt(n) / CELL_FACTOR cells.
CELL_FACTOR = 20
LEAF_POINTS = 32
#: Links kept before they are reduced to one per point.
MOST_LINKS = 1_000_000
#: Room for rounding, so that no bound cuts off a pair on the edge.
SLACK = 1e-9


@dataclass
class Ball:
    """Points around a centre, none farther than ``reach``."""

    centre: np.ndarray
    reach: float
    points: np.ndarray
    inner: list[Ball] = field(default_factory=list)


def _distances(units: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (units @ centre), 0))


def cover_tree(units: np.ndarray, points: np.ndarray, radius: float = 2.0) -> Ball:
    """The tree over ``units[points]``, whose inner balls have half the radius."""
    away = _distances(units[points], units[points[0]])
    ball = Ball(units[points[0]], float(away.max()), points)
    if len(points) > LEAF_POINTS and ball.reach > SLACK:
        while radius / 2 >= ball.reach:
            radius /= 2
        left = points
        while len(left):
            inside = _distances(units[left], units[left[0]]) <= radius / 2
            inside[0] = True
            ball.inner.append(cover_tree(units, left[inside], radius / 2))
            left = left[~inside]
    return ball


class _Links:
    """Linked copies per point, and which points hang together."""

    def __init__(self, copies: np.ndarray) -> None:
        self.copies = copies
        self.count = np.zeros(len(copies), np.int64)
        self.root = np.arange(len(copies))
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.count, a, self.copies[b])
        np.add.at(self.count, b, self.copies[a])
        self.pairs.append((a, b))
        self.held += len(a)
        if self.held > MOST_LINKS:
            self.join()

    def join(self) -> None:
        """Give all points that links connect the same, smallest root."""
        if not self.pairs:
            return
        a, b = map(np.concatenate, zip(*self.pairs))
        everyone = np.arange(len(self.root))
        self.root = smallest_reachable(
            len(self.root), np.concatenate([a, everyone]), np.concatenate([b, self.root])
        )
        self.pairs, self.held = [], 0


def near_pairs(
    units: np.ndarray, left: np.ndarray, right: np.ndarray, least_cosine: float, links: _Links
) -> None:
    """Add all links between the points ``left`` and ``right`` to ``links``.

    The two are either the same points or have none in common.
    """
    if not len(left) or not len(right):
        return
    within = left is right
    reach = (2 - 2 * least_cosine) ** 0.5 + SLACK
    first = cover_tree(units, left)
    waiting = [([first], [first if within else cover_tree(units, right)])]
    while waiting:
        some, others = waiting.pop()
        centres = np.stack([b.centre for b in others])
        reaches = np.array([b.reach for b in others])
        for ball in some:
            close = np.flatnonzero(_distances(centres, ball.centre) <= reaches + ball.reach + reach)
            leaves = [others[i].points for i in close if not others[i].inner]
            deeper = [inner for i in close for inner in others[i].inner]
            if ball.inner:
                # Open both sides; a leaf on the other side waits as it is.
                kept = deeper + [others[i] for i in close if not others[i].inner]
                if kept:
                    waiting.append((ball.inner, kept))
                continue
            if deeper:
                waiting.append(([ball], deeper))
            if leaves:
                points = np.concatenate(leaves)
                a, b = np.nonzero(units[ball.points] @ units[points].T >= least_cosine)
                a, b = ball.points[a], points[b]
                if within:
                    a, b = a[a < b], b[a < b]
                links.add(a, b)


def _link_cells(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links of one pair of cells: per point its linked copies and its root."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = _Links(rows["copies"].to_numpy(np.int64))
    own = rows["own"].to_numpy()
    left = np.flatnonzero(own == rows["low"].iat[0])
    same = rows["low"].iat[0] == rows["high"].iat[0]
    near_pairs(units, left, left if same else np.flatnonzero(own != rows["low"].iat[0]), least_cosine, links)
    links.join()
    found = np.flatnonzero(links.count)
    nodes = rows["node"].to_numpy()
    return pd.DataFrame(
        {"node": nodes[found], "linked": links.count[found], "root": nodes[links.root[found]]}
    )


def _usable(vector) -> Column:
    """Whether a vector has a direction: no null or non-finite part, not all zero."""
    whole = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def _away(a, b) -> Column:
    """Distance of two vectors on the unit sphere."""
    dot = lambda x, y: F.aggregate(
        F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v
    )
    cosine = dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))
    return F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0)))


def link_vectors(vectors: DataFrame, *, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows link when their labels are equal and the cosine of their embeddings,
    in double precision, is at least ``least_cosine``. A null label, and a
    vector that is null, all zero or has null or non-finite parts, link with
    nothing. ``component_id`` is the smallest ``vec_id`` that links reach, and
    ``kept`` is true there. Repeated rows are equal vectors and link; rows
    without a ``vec_id`` are left out of all links. Vectors of one label must
    have the same length. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    points = scratch.keep(
        rows.where(usable)
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "points",
    )
    # Draw each label's centres by a hash; the smallest hash is always one.
    drawn = F.xxhash64("node", F.lit("centre"))
    sizes = points.groupBy("label").agg(F.count("*").alias("n"), F.min(drawn).alias("first"))
    share = 1 / (CELL_FACTOR * F.sqrt("n"))
    centres = scratch.keep_small(
        points.join(sizes, "label")
        .where((drawn == F.col("first")) | (drawn < (2 * share - 1) * float(2**63)))
        .select("label", F.col("node").alias("cell"), F.col("vector").alias("centre")),
        "centres",
    )
    reached = scratch.keep(
        points.join(centres, "label").select(
            "node", "label", "cell", _away(F.col("vector"), F.col("centre")).alias("away")
        ),
        "distances",
    )
    homes = reached.groupBy("node").agg(F.min(F.struct("away", "cell")).alias("home"))
    homes = scratch.keep_small(homes.select("node", "home.*").withColumnRenamed("cell", "own"), "homes")
    covering = homes.groupBy(F.col("own").alias("cell")).agg(F.max("away").alias("radius"))
    limit = (2 - 2 * least_cosine) ** 0.5 + SLACK
    # Centres are points too, so their distances from each other are known.
    between = reached.join(centres.select(F.col("cell").alias("node")), "node").select(
        F.col("node").alias("own"), "cell", F.col("away").alias("between")
    )
    to_plane = (F.col("away") ** 2 - F.col("home") ** 2) / (2 * F.col("between"))
    visits = (
        reached.join(homes.select("node", "own", F.col("away").alias("home")), "node")
        .join(covering, "cell")
        .join(between, ["own", "cell"])
        .where(
            (F.col("cell") == F.col("own"))
            | (F.col("away") <= F.col("radius") + limit)
            # Centres that all but coincide have no plane between them.
            & ((F.col("between") < 1e-3) | (to_plane <= limit))
        )
        .select(
            "node", "own", F.least("own", "cell").alias("low"), F.greatest("own", "cell").alias("high")
        )
    )
    linked = scratch.keep(
        visits.join(points.select("node", "vector", "copies"), "node")
        .groupBy("low", "high")
        .applyInPandas(
            lambda rows: _link_cells(rows, least_cosine), "node long, linked long, root long"
        ),
        "links",
    )
    groups = connected_components(linked, "node", "root", scratch)
    counts = linked.groupBy("node").agg(F.sum("linked").alias("linked"))
    named = (
        points.join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            F.col("label").alias("__label"),
            F.col("vector").alias("__vector"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("__links"),
            F.coalesce("component", "node").alias("__component"),
        )
    )
    same = (rows["label"] == F.col("__label")) & (rows["vector"] == F.col("__vector"))
    return (
        rows.join(named, same & F.col("vec_id").isNotNull(), "left")
        .select(
            "vec_id",
            F.coalesce("__links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("__component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return link_vectors(read_table(spark, folder, "embeddings"))
