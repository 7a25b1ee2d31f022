"""Clean events and quarantine as stored tables that follow the log.

A validated log is kept in one folder with two tables, the clean events and the
quarantined lines. A change writes only the rows it adds and the keys of those it
takes away, as a numbered version; readers put the versions together. Both tables
change at once: a version counts from the moment its last part, the folder in
``changes``, is finished. So a killed run leaves the tables as they were.

``events/v=N``
    clean events added by version N;
``quarantine/v=N``
    quarantined lines added by it;
``gone/v=N``
    lines of earlier versions that it takes out of either table;
``changes/v=N``
    written last: how many lines it added to and took out of both tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contract import TYPED_EVENT_COLUMNS
from shoplake.functions import json_fields as J
from shoplake.operators.line_checks import check_lines
from shoplake.operators.report import LINE_KEY, flag_lines, judge_lines
from shoplake.operators.sequence import repeated_ids
from shoplake.plans.log_audit import quarantined, typed_events
from shoplake.plans.staging import stage
from shoplake.plans.versions import finished_versions
from shoplake.session import prepare_session, run_folder

PARTS = ("events", "quarantine", "gone", "changes")
SCHEMAS = {
    "events": (
        "source_file string, line_no bigint, event_id string, user_id string, product_id string, "
        "product_name string, event_type string, event_time timestamp, event_date date, "
        "price double, quantity bigint, category string"
    ),
    "quarantine": "source_file string, line_no bigint, raw string, reasons array<string>",
    "gone": "part string, source_file string, line_no bigint",
}
#: What tells whether a stored line is still the same. The event date follows from the time.
CONTENT = {
    "events": [c for c in TYPED_EVENT_COLUMNS if c not in (*LINE_KEY, "event_date")],
    "quarantine": ["raw", "reasons"],
}


def _read(spark: SparkSession, root: str, part: str) -> DataFrame:
    """All rows of ``part`` in finished versions, with their version ``v``."""
    versions, _ = finished_versions(spark, f"{root}/changes")
    if not versions:
        raise ValueError(f"no stored log in {root}")
    folders = [f"{root}/{part}/v={v}" for v in versions]
    return (
        spark.read.schema(f"{SCHEMAS[part]}, v int").option("basePath", f"{root}/{part}").parquet(*folders)
    )


def _current(spark: SparkSession, root: str, part: str) -> DataFrame:
    gone = (
        _read(spark, root, "gone")
        .where(F.col("part") == part)
        .groupBy(*LINE_KEY)
        .agg(F.max("v").alias("gone_in"))
    )
    rows = _read(spark, root, part).join(gone, LINE_KEY, "left")
    return rows.where(F.col("gone_in").isNull() | (F.col("gone_in") <= F.col("v")))


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    """The clean events of the stored log."""
    return _current(spark, root, "events").select(*TYPED_EVENT_COLUMNS)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines of the stored log, with the rules they broke."""
    return _current(spark, root, "quarantine").select(*LINE_KEY, "raw", "reasons")


def store_changes(
    root: str, events: DataFrame, quarantine: DataFrame, gone: DataFrame | None = None
) -> int:
    """Add a version to the stored log at ``root``, which may be new.

    ``gone`` has the columns ``part`` (``events`` or ``quarantine``),
    ``source_file`` and ``line_no``. Returns the version's number.
    """
    spark = events.sparkSession
    number = max(finished_versions(spark, f"{root}/{part}")[1] for part in PARTS)
    if gone is None:
        gone = quarantine.where(F.lit(False)).withColumn("part", F.lit("quarantine"))
    tables = {
        "events": events.select(*TYPED_EVENT_COLUMNS),
        "quarantine": quarantine.select(*LINE_KEY, "raw", "reasons"),
        "gone": gone.select("part", *LINE_KEY),
    }
    counts = None
    for part, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{root}/{part}/v={number}")
        written = spark.read.schema(SCHEMAS[part]).parquet(f"{root}/{part}/v={number}")
        n = written.agg(F.lit(part).alias("part"), F.count(F.lit(1)).alias("n_lines"))
        counts = n if counts is None else counts.unionByName(n)
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{root}/changes/v={number}")
    return number


def _content(part: str) -> Column:
    """A digest of what the store keeps of a line besides its key."""
    return F.xxhash64(*CONTENT[part])


def _held(rows: DataFrame, part: str) -> DataFrame:
    """What the store holds of ``rows`` of its table ``part``."""
    event_id = F.col("event_id") if part == "events" else F.lit(None).cast("string")
    return rows.select(
        F.lit(part).alias("part"), *LINE_KEY, event_id.alias("event_id"), _content(part).alias("content")
    )


def _update(judged: DataFrame, held: DataFrame, root: str, work: str) -> DataFrame:
    """Bring the stored log up to date with newly judged lines.

    ``judged`` has the present verdicts of some lines, and ``held`` what the store
    has of these and of lines that are no more. Both are staged tables. Only lines
    that differ are written. They are returned: ``part`` and ``now_part`` tell the
    table that each was and is in.
    """
    now = judged.select(
        *LINE_KEY,
        F.when(F.col("is_invalid"), "quarantine").otherwise("events").alias("now_part"),
        F.when(F.col("is_invalid"), _content("quarantine"))
        .otherwise(_content("events"))
        .alias("now_content"),
    )
    same = (F.col("part") == F.col("now_part")) & (F.col("content") == F.col("now_content"))
    moves = held.join(now, LINE_KEY, "full").where(~F.coalesce(same, F.lit(False)))
    moves = stage(moves, f"{work}/moves")
    if not moves.isEmpty():
        renewed = judged.join(moves.where("now_part is not null"), LINE_KEY, "left_semi")
        gone = moves.where("part is not null")
        store_changes(root, typed_events(renewed), quarantined(renewed), gone)
    return moves


def replay_quarantine(
    spark: SparkSession, root: str, catalog: DataFrame, event_types: DataFrame
) -> DataFrame:
    """Judge the quarantined lines again, and move the valid ones to the clean events.

    For use after the catalog or the event types have grown. Only the quarantine is
    read. Whether an earlier line carries a line's event id does not depend on the
    catalog, so that reason stays as it was; all others are found anew. Returns the
    moved lines as clean events, none if called again.
    """
    prepare_session(spark)
    work = run_folder(spark, "replay")
    quarantine = stored_quarantine(spark, root)
    lines = quarantine.select(
        *LINE_KEY, "raw", F.array_contains("reasons", "duplicate_id").alias("is_duplicate")
    )
    judged = stage(judge_lines(check_lines(lines, catalog, event_types)), f"{work}/judged")
    held = stage(_held(quarantine, "quarantine"), f"{work}/held")
    moves = _update(judged, held, root, work)
    moved = moves.where("now_part = 'events'").select(*LINE_KEY)
    return typed_events(judged).join(moved, LINE_KEY, "left_semi").select(*TYPED_EVENT_COLUMNS)


def replace_files(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    replaced: DataFrame,
    catalog: DataFrame,
    event_types: DataFrame,
) -> DataFrame:
    """Bring the stored log up to date with files that came again under their path.

    ``lines`` is the whole log as it is now, and ``replaced`` names the files in a
    column ``source_file``. Judged anew are the lines of these files, and all others
    with an event id that these files carry or carried: once the first line with an
    id is gone, the next is no repetition. No other line is checked. Returns one row
    per line that is in only one of the former and the present clean events:
    ``change`` (``removed`` or ``added``), the line's key and ``event_id``.
    """
    prepare_session(spark)
    work = run_folder(spark, "replaced-files")
    # As a stored table it is known to be small, and the log's text is not shuffled to join it.
    replaced = stage(replaced.select("source_file").distinct(), f"{work}/replaced")
    again = stage(
        check_lines(lines.join(replaced, "source_file", "left_semi"), catalog, event_types),
        f"{work}/checked_again",
    )
    events, quarantine = stored_events(spark, root), stored_quarantine(spark, root)
    value = J.field(J.parse_object(F.col("raw"))[0], "event_id")
    quarantined_ids = quarantine.select(*LINE_KEY, J.as_string(value, J.kind(value)).alias("event_id"))
    carried = stage(
        events.select(*LINE_KEY, "event_id").unionByName(quarantined_ids), f"{work}/carried"
    )
    ids = (
        carried.join(replaced, "source_file", "left_semi")
        .select("event_id")
        .unionByName(again.select("event_id"))
        .distinct()
    )
    others = (
        carried.join(replaced, "source_file", "left_anti").join(ids, "event_id", "left_semi").select(*LINE_KEY)
    )
    others = stage(others, f"{work}/others")
    of_others = stage(
        check_lines(lines.join(others, LINE_KEY, "left_semi"), catalog, event_types),
        f"{work}/checked_others",
    )
    checked = again.unionByName(of_others)
    judged = stage(flag_lines(checked, repeated_ids(checked)), f"{work}/judged")

    def concerned(rows: DataFrame) -> DataFrame:
        of_files = rows.join(replaced, "source_file", "left_semi")
        return of_files.unionByName(rows.join(others, LINE_KEY, "left_semi").select(*of_files.columns))

    held = _held(concerned(events), "events").unionByName(_held(concerned(quarantine), "quarantine"))
    moves = _update(judged, stage(held, f"{work}/held"), root, work)
    before = F.coalesce(F.col("part") == "events", F.lit(False))
    after = F.coalesce(F.col("now_part") == "events", F.lit(False))
    changes = moves.where(before != after).select(
        F.when(before, "removed").otherwise("added").alias("change"), *LINE_KEY, F.col("event_id").alias("_former")
    )
    return changes.join(judged.select(*LINE_KEY, "event_id"), LINE_KEY, "left").select(
        "change", *LINE_KEY, F.coalesce("_former", "event_id").alias("event_id")
    )
