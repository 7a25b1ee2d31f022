"""Exactly-once output of micro-batch jobs.

A ``foreachBatch`` function may run again for a batch id after a failure or
a restart. Every table a batch writes therefore goes to its own folder
``<table>/batch_id=<N>``, and it is written only when that folder does not
exist yet: the batch's rows are first written to a fresh staging folder and
then moved into place with one folder rename. A downstream file-stream reader
thus sees all files of a batch or none, and a rerun of a committed batch
writes nothing new.

These functions run on the Spark driver inside ``foreachBatch`` and use the
Hadoop file system API of the session, so they work on any shared storage
whose rename of a folder is atomic (HDFS, local disks, ABFS with
hierarchical namespace).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this job made itself (scratch of one batch)."""
    fs, hadoop_path = _fs(spark, path)
    fs.delete(hadoop_path, True)


def batch_path(output: str, table: str, batch_id: int) -> str:
    return f"{output}/{table}/batch_id={int(batch_id)}"


def commit_batch_table(
    df: DataFrame, output: str, table: str, batch_id: int, *partition_by: str
) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``table`` unless already there.

    Returns True when this call wrote the batch.
    """
    staging = _write(df, output, table, batch_id, *partition_by)
    return bool(staging) and _publish(df.sparkSession, staging, output, table, batch_id)


def _write(
    df: DataFrame, output: str, table: str, batch_id: int, *partition_by: str
) -> str | None:
    """Write ``df`` to a staging folder and return it; None if the batch is committed."""
    if exists(df.sparkSession, batch_path(output, table, batch_id)):
        return None
    staging = f"{output}/_staging/{table}-{int(batch_id)}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return staging


def _publish(spark: SparkSession, staging: str, output: str, table: str, batch_id: int) -> bool:
    """Move a staged batch into place; False if another attempt was first."""
    final = batch_path(output, table, batch_id)
    fs, source = _fs(spark, staging)
    _, target = _fs(spark, final)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        if not fs.exists(target):
            raise RuntimeError(f"could not commit {final}")
        # Another attempt committed the same batch first; its rows are the
        # same, and the staging copy made here is removed.
        fs.delete(source, True)
        return False
    return True


def commit_batch_tables(
    tables: dict[str, DataFrame], output: str, batch_id: int, last: str | None = None
) -> None:
    """Commit several tables of one batch side by side.

    Small batches leave most of a cluster idle while one table is written. Each
    table is committed on its own; the first failure is raised once all have ended.
    Table ``last`` is written with the others, but appears only once all of them have.
    """
    spark = next(iter(tables.values())).sparkSession

    def commit(table: str) -> str | None:
        if table == last:
            return _write(tables[table], output, table, batch_id)
        commit_batch_table(tables[table], output, table, batch_id)
        return None

    with ThreadPoolExecutor(len(tables)) as pool:
        # Jobs keep the properties of the stream, so that stopping it ends them.
        in_stream = inheritable_thread_target(spark)(commit)
        running = {table: pool.submit(in_stream, table) for table in tables}
    staged = [one.result() for one in running.values()]
    for staging in filter(None, staged):
        _publish(spark, staging, output, last, batch_id)


def committed_batches(
    spark: SparkSession, output: str, table: str, schema: str | None = None
) -> DataFrame | None:
    """Every committed batch of ``table`` with its ``batch_id``; None if none.

    With a ``schema``, which includes ``batch_id``, no file is opened to find it.
    """
    root = f"{output}/{table}"
    if not exists(spark, root):
        return None
    reader = spark.read.option("basePath", root)
    return (reader.schema(schema) if schema else reader).parquet(root)
