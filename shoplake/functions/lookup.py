"""Lookups against dimension tables.

The product catalog and the event-type domain are looked up by every event
line. Spark broadcasts them while they are small in bytes and shuffles
otherwise; what it can't know is whether a key is unique, which
:func:`dimension` checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(table: DataFrame, key: str) -> DataFrame:
    """``table``, if ``key`` is unique in it.

    Raises ``ValueError`` when a non-null key occurs twice, since such a table
    would multiply event rows in a join.
    """
    if not table.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").isEmpty():
        raise ValueError(f"dimension key {key!r} is repeated")
    return table
