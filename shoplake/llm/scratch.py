"""Intermediate tables of one run, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.staging import stage
from shoplake.session import run_folder
from shoplake.streaming.commits import remove

#: Rows that one task of a small table reads.
TASK_ROWS = 500_000


class Scratch:
    """A new folder for one run's intermediate tables.

    A table written here cuts the lineage: what was computed once survives a
    lost executor and is never computed again.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.folder = run_folder(spark, label)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back."""
        self._made.add(name)
        return stage(df, f"{self.folder}/{name}")

    def keep_small(self, df: DataFrame, name: str) -> DataFrame:
        """Like :meth:`keep`, read back by as few tasks as its rows need.

        Loops over tables that may be small then cost no shuffles while they
        are: what one task holds is already grouped.
        """
        table = self.keep(df, name)
        return table.coalesce(1 + table.count() // TASK_ROWS)

    def drop(self, name: str) -> None:
        """Delete table ``name`` if this run wrote it."""
        if name in self._made:
            self._made.discard(name)
            remove(self.spark, f"{self.folder}/{name}")
