"""Writing intermediate and final tables.

A staged table is written once to the shared folder and read back, which
cuts the lineage: later stages re-read compact Parquet columns instead of
re-parsing JSON, and a lost executor never forces a recomputation from the
raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given, so an empty table (no data files) reads back too.
    return df.sparkSession.read.schema(df.schema).parquet(path)
