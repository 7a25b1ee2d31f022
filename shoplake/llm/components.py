"""Connected components of a link table of any size.

Up to ``TASK_LINKS`` links are joined up by one task. Larger tables are never
gathered: they alternate two steps until nothing changes. The first points every
larger neighbour of a node at the node's smallest neighbour; the second points a
node and its other parents at its smallest parent. Both only need the minimum
per node, which is aggregated before the shuffle, so a node with very many links
does not become one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import Scratch

#: Links that one task may hold, at 16 bytes each and as much again for sorting.
TASK_LINKS = 1_000_000


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the smallest that links ``a - b`` reach."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(root, before[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
        if (root == before).all():
            return root


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = pa.Table.from_batches(list(batches), _LINKS)
    ends = np.concatenate([np.asarray(links["child"]), np.asarray(links["parent"])])
    nodes, place = np.unique(ends, return_inverse=True)
    root = nodes[smallest_reachable(len(nodes), *np.split(place, 2))]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(root)], names=["node", "component"])


_LINKS = pa.schema([("child", pa.int64()), ("parent", pa.int64())])


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """One round over links ``(child, parent)`` with ``child > parent``."""
    both = links.unionByName(
        links.select(F.col("parent").alias("child"), F.col("child").alias("parent"))
    )
    smallest = both.groupBy("child").agg(F.min("parent").alias("low"))
    hub = smallest.select(
        F.col("child").alias("parent"), F.least("child", "low").alias("low")
    )
    raised = (
        links.join(hub, "parent")
        .select("child", F.col("low").alias("parent"))
        # A node also keeps the smallest neighbour it has itself.
        .unionByName(
            smallest.where("low < child").select("child", F.col("low").alias("parent"))
        )
        .distinct()
    )
    lowest = raised.groupBy("child").agg(F.min("parent").alias("low"))
    return (
        raised.join(lowest, "child")
        .where("parent > low")
        .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        .unionByName(lowest.select("child", F.col("low").alias("parent")))
        .distinct()
    )


def connected_components(
    links: DataFrame, left: str, right: str, scratch: Scratch, *, task_links: int = TASK_LINKS
) -> DataFrame:
    """``(node, component)`` for every node that has a link.

    ``component`` is the smallest node that can be reached. Links with a null
    end and links of a node to itself say nothing and are ignored; repeated
    links count once. No links give no rows.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    table = links.where(a != b).select(
        F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")
    )
    table, before, turn = scratch.keep(table.distinct(), "links-0"), None, 0
    while True:
        state = table.agg(
            F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))
        ).first()
        if state[0] <= task_links:
            return table.coalesce(1).mapInArrow(_join_up, "node long, component long")
        if state == before:
            break
        before, turn = state, turn + 1
        table = scratch.keep(_point_at_smallest(table), f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
    nodes = table.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    roots = nodes.select(F.col("component").alias("node"), "component").distinct()
    return nodes.unionByName(roots)
