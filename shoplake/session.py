"""Session settings and the shared working folder.

Every job calls :func:`prepare_session` before it casts times or parses
JSON: times are UTC, and a key repeated inside one JSON object keeps its last
value instead of failing the whole line. It also lets one task list many of the
files that a stream takes in, where Spark would start a task for each.

Jobs that write intermediate tables, sinks or stream checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own,
    which is then registered as its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="shoplake-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
