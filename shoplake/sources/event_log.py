"""Landed lines of the raw zone.

A landed line is one physical line of a file that has been closed in the raw
zone. Files whose base name starts with ``_`` are still being written: their
last line may be cut short, so every job ignores them.

Log order is ``landed_at``, then ``source_file``, then ``line_no``. A file
without a landing time sorts after every file that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = ("source_file", "line_no", "raw", "landed_at")


def base_name(path: Column) -> Column:
    """The last path segment of a file path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_landed(path: Column) -> Column:
    """True for a closed file: its base name does not start with ``_``."""
    return ~base_name(path).startswith("_")


def landed_lines(event_log: DataFrame) -> DataFrame:
    """The lines of closed files, with the columns every check reads."""
    return event_log.filter(is_landed(F.col("source_file"))).select(*LINE_COLUMNS)


def log_order() -> list[Column]:
    """Sort keys of log order."""
    return [
        F.col("landed_at").asc_nulls_last(),
        F.col("source_file").asc(),
        F.col("line_no").asc(),
    ]


def log_position(prefix: str = "") -> Column:
    """A struct whose natural ordering is log order.

    The leading flag puts files without a landing time last, as
    :func:`log_order` does, so ``min`` of this struct is the earliest line in
    log order.
    """
    return F.struct(
        F.col(f"{prefix}landed_at").isNull().alias("unlanded"),
        F.col(f"{prefix}landed_at").alias("landed_at"),
        F.col(f"{prefix}source_file").alias("source_file"),
        F.col(f"{prefix}line_no").alias("line_no"),
    )
