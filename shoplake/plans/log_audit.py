"""Audit of the landed event log: one job per question asked of it.

Each public function takes a Spark session and a data folder holding the
``event_log``, ``product_catalog`` and ``event_types`` tables, and returns a
DataFrame. The composition is always the same:

1. landed lines (files still being written are ignored);
2. row checks (:func:`shoplake.operators.line_checks.check_lines`), no
   shuffle;
3. when a job also needs repeated ids or disorder, the row checks are staged
   once to the shared folder, and the sequence checks and the final verdicts
   are derived from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.contract import REASON_CODES, TYPED_EVENT_COLUMNS
from shoplake.operators.line_checks import (
    catalog_checks,
    check_lines,
    event_type_check,
    field_checks,
    parse_lines,
)
from shoplake.operators.report import (
    first_problems,
    flag_lines,
    per_file_summary,
    problem_rows,
    quality_summary,
    type_counts,
)
from shoplake.operators.sequence import (
    DEFAULT_BUCKET_LINES,
    out_of_order,
    previous_in_group,
    repeated_ids,
)
from shoplake.plans.staging import stage
from shoplake.session import prepare_session, run_folder
from shoplake.sources import tables
from shoplake.sources.event_log import landed_lines, log_order, log_position
from shoplake.sources.text_files import number_placed, scan_placed_lines


# ---------------------------------------------------------------- building blocks


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return landed_lines(tables.event_log(spark, folder))


def field_checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines with the per-field checks only, computed lazily.

    Jobs that need no catalog or event-type verdict use this, so their
    plans carry no lookup joins.
    """
    return field_checks(parse_lines(lines_of(spark, folder)))


def type_checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Field-checked lines with the verdict on their event type."""
    return event_type_check(
        field_checked_lines(spark, folder), tables.event_types(spark, folder)
    )


def catalog_checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Field-checked lines compared with the catalog."""
    return catalog_checks(
        field_checked_lines(spark, folder), tables.product_catalog(spark, folder)
    )


def checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Row-checked landed lines, computed lazily."""
    return check_lines(
        lines_of(spark, folder),
        tables.product_catalog(spark, folder),
        tables.event_types(spark, folder),
    )


def audit_lines(
    checked: DataFrame,
    *,
    per_file: bool = False,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """Full line verdicts from row-checked lines.

    ``per_file`` judges repeated ids within each file only, as when every
    file is validated on its own.
    """
    return flag_lines(
        checked,
        repeated_ids(checked, per_file=per_file),
        out_of_order(checked, bucket_lines=bucket_lines),
    )


def flagged_lines(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    *,
    disorder: bool = False,
    raw: bool = False,
) -> DataFrame:
    """Line verdicts of the landed log, with the row checks staged in
    ``work`` (a fresh run folder when not given).

    Only with ``disorder`` are lines compared with the one before, and only with
    ``raw`` is their text, most of a line, staged too."""
    work = work or run_folder(spark, "audit")
    checked = checked_lines(spark, folder)
    checked = stage(checked if raw else checked.drop("raw"), f"{work}/row_checks")
    return audit_lines(checked) if disorder else flag_lines(checked, repeated_ids(checked))


def typed_rows(flagged: DataFrame) -> DataFrame:
    """Flagged lines as typed event rows (no filter)."""
    return flagged.select(
        *[
            F.to_date("event_time").alias("event_date") if c == "event_date" else F.col(c)
            for c in TYPED_EVENT_COLUMNS
        ]
    )


def typed_events(flagged: DataFrame) -> DataFrame:
    """Valid lines as typed event rows."""
    return typed_rows(flagged.filter(~F.col("is_invalid")))


def quarantined(flagged: DataFrame) -> DataFrame:
    """Invalid lines, raw text untouched, with the rules they broke."""
    return flagged.filter(F.col("is_invalid")).select(
        "source_file", "line_no", "raw", "reasons"
    )


def well_formed(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("malformed"))


# ---------------------------------------------------------------- row checks


def parse_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which landed lines are exactly one JSON object, and how many keys."""
    parsed = parse_lines(lines_of(spark, folder))
    return parsed.select(
        "source_file",
        "line_no",
        "malformed",
        F.when(~F.col("malformed"), F.col("n_keys")).cast("int").alias("n_keys"),
    )


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Required keys absent from each well-formed line."""
    return well_formed(field_checked_lines(spark, folder)).select(
        "source_file",
        "line_no",
        "missing_fields",
        F.col("required_violation").alias("violation"),
    )


def check_string_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Text fields whose value is not a JSON string, per well-formed line."""
    return well_formed(field_checked_lines(spark, folder)).select(
        "source_file", "line_no", "non_string", "non_string_fields"
    )


def check_price_type(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines whose price is not a JSON number (booleans pass)."""
    return well_formed(field_checked_lines(spark, folder)).select(
        "source_file", "line_no", "bad_price"
    )


def check_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines whose quantity is not a positive 64-bit integer token."""
    return well_formed(field_checked_lines(spark, folder)).select(
        "source_file", "line_no", "bad_quantity"
    )


def check_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines whose event_type is not exactly an allowed type."""
    return well_formed(type_checked_lines(spark, folder)).select(
        "source_file", "line_no", "bad_event_type"
    )


def check_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp validity and the UTC instant of each well-formed line."""
    return well_formed(field_checked_lines(spark, folder)).select(
        "source_file", "line_no", "bad_timestamp", "event_time"
    )


def check_unknown_product(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines whose product_id is not a catalog key."""
    return well_formed(catalog_checked_lines(spark, folder)).select(
        "source_file", "line_no", "unknown_product"
    )


def check_catalog_match(spark: SparkSession, folder: str) -> DataFrame:
    """Name and category disagreement with the catalog, for known products."""
    return (
        well_formed(catalog_checked_lines(spark, folder))
        .filter(~F.col("unknown_product"))
        .select(
            "source_file", "line_no", "product_id", "name_mismatch", "category_mismatch"
        )
    )


# ---------------------------------------------------------------- sequence checks


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeating an event id first seen earlier in log order."""
    work = run_folder(spark, "duplicates")
    checked = stage(
        field_checked_lines(spark, folder).select(
            "source_file", "line_no", "landed_at", "event_id"
        ),
        f"{work}/ids",
    )
    return repeated_ids(checked)


def line_times(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """``source_file``, ``line_no`` and ``event_time`` of all timed lines, staged.

    The filter follows the staging: before it, Spark would parse each line again
    for the filter alone."""
    times = field_checked_lines(spark, folder).select("source_file", "line_no", "event_time")
    return stage(times, f"{work}/times").filter(F.col("event_time").isNotNull())


def out_of_order_lines(
    spark: SparkSession, folder: str, bucket_lines: int = DEFAULT_BUCKET_LINES
) -> DataFrame:
    """Timed lines earlier than the previous timed line of their file.

    Both sides of the bucketed comparison read the staged times.
    """
    work = run_folder(spark, "disorder")
    timed = line_times(spark, folder, work)
    return out_of_order(timed, bucket_lines=bucket_lines)


def invalid_line_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed line marked valid or invalid."""
    return flagged_lines(spark, folder).select("source_file", "line_no", "is_invalid")


# ---------------------------------------------------------------- validation runs


def validate_log(
    spark: SparkSession,
    lines: DataFrame,
    catalog: DataFrame,
    event_types: DataFrame,
    output: str,
    *,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """Validate landed lines and write the full report under ``output``.

    Written tables (each replaced on a rerun): ``checked`` (one row per
    line with every verdict), ``events`` (valid lines as typed events,
    partitioned by ``event_date``), ``quarantine`` (invalid lines with
    reasons), ``type_counts``, ``first_problems`` and ``summary`` (the
    seven counters and the verdict). Returns the summary.
    """
    prepare_session(spark)
    row_checks = stage(check_lines(lines, catalog, event_types), f"{output}/row_checks")
    return _write_report(row_checks, output, bucket_lines)


def _write_report(row_checks: DataFrame, output: str, bucket_lines: int) -> DataFrame:
    flagged = stage(
        audit_lines(row_checks, bucket_lines=bucket_lines), f"{output}/checked"
    )
    stage(typed_events(flagged), f"{output}/events", "event_date")
    stage(quarantined(flagged), f"{output}/quarantine")
    stage(type_counts(flagged).orderBy("event_type").coalesce(1), f"{output}/type_counts")
    stage(first_problems(problem_rows(flagged)), f"{output}/first_problems")
    return stage(quality_summary(flagged).coalesce(1), f"{output}/summary")


def validate_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The seven quality counters and the verdict of the whole landed log."""
    prepare_session(spark)
    return validate_log(
        spark,
        lines_of(spark, folder),
        tables.product_catalog(spark, folder),
        tables.event_types(spark, folder),
        run_folder(spark, "validation"),
    )


def validate_path(
    spark: SparkSession,
    path: str,
    catalog: DataFrame,
    event_types: DataFrame,
    output: str | None = None,
    *,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """Validate a text file, or all files of a folder, in one call.

    Files are taken in order of their path, whenever they were written, and read
    with those of all subfolders, but for names that start with ``_``. A missing
    path is an error. Writes and returns what :func:`validate_log` does, into a new
    run folder unless ``output`` is given: beside the returned counters also the
    counts per event type and the first ten problems.
    """
    prepare_session(spark)
    output = output or run_folder(spark, "validation")
    unlanded = F.lit(None).cast("timestamp").alias("landed_at")
    lines = scan_placed_lines(spark, path).select("*", unlanded)
    row_checks = stage(check_lines(lines, catalog, event_types), f"{output}/row_checks")
    return _write_report(number_placed(row_checks), output, bucket_lines)


def validate_files(
    spark: SparkSession,
    lines: DataFrame,
    catalog: DataFrame,
    event_types: DataFrame,
    output: str,
    *,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """Validate every file on its own; write and return the per-file report."""
    prepare_session(spark)
    row_checks = stage(check_lines(lines, catalog, event_types), f"{output}/row_checks")
    flagged = audit_lines(row_checks, per_file=True, bucket_lines=bucket_lines)
    return stage(per_file_summary(flagged), f"{output}/file_report")


def validate_each_file(spark: SparkSession, folder: str) -> DataFrame:
    """Counters and verdict of each landed file validated on its own."""
    prepare_session(spark)
    return validate_files(
        spark,
        lines_of(spark, folder),
        tables.product_catalog(spark, folder),
        tables.event_types(spark, folder),
        run_folder(spark, "file-validation"),
    )


def typed_clean_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Valid landed lines as typed events, written partitioned by day.

    The table ``output`` is replaced; without it, a new run folder is used."""
    work = run_folder(spark, "clean-events")
    flagged = flagged_lines(spark, folder, work)
    events = stage(typed_events(flagged), output or f"{work}/events", "event_date")
    return events.select(*TYPED_EVENT_COLUMNS)


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid landed lines, untouched, with the rules each one broke."""
    work = run_folder(spark, "quarantine")
    flagged = flagged_lines(spark, folder, work, raw=True)
    return stage(quarantined(flagged), f"{work}/quarantine")


# ---------------------------------------------------------------- reports


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per allowed event type, written as a table and sorted by type."""
    counts = type_counts(type_checked_lines(spark, folder))
    return stage(counts, f"{run_folder(spark, 'type-counts')}/counts").orderBy("event_type")


def type_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per allowed event type in each landed file."""
    return type_counts(type_checked_lines(spark, folder), "source_file").select(
        "source_file", "event_type", "n"
    )


def problem_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every reportable problem, one row per line and rule, in log order."""
    return (
        problem_rows(flagged_lines(spark, folder))
        .orderBy(*log_order(), "rule_order")
        .select("source_file", "line_no", "rule_order", "code", "detail")
    )


def first_ten_problems(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten problems of the log, numbered in log order."""
    return first_problems(problem_rows(flagged_lines(spark, folder)), 10)


def invalid_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per broken rule, with their share of all lines."""
    # One pass: a single global aggregate (partial per task) counts every
    # reason and all lines together, then the one row is turned into rows.
    counts = flagged_lines(spark, folder).agg(
        F.count(F.lit(1)).alias("total"),
        *[
            F.count_if(F.array_contains("reasons", code)).alias(code)
            for code in REASON_CODES
        ],
    )
    per_reason = counts.unpivot("total", list(REASON_CODES), "reason", "n_lines")
    return per_reason.filter(F.col("n_lines") > 0).select(
        "reason",
        "n_lines",
        (F.col("n_lines") / F.col("total")).alias("share"),
    )


def daily_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Landed volume, invalid lines and disorder per landing day."""
    flagged = flagged_lines(spark, folder, disorder=True)
    return (
        flagged.groupBy(F.to_date("landed_at").alias("landed_date"))
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if("is_invalid").alias("invalid_lines"),
            F.count_if("is_out_of_order").alias("out_of_order"),
        )
        .withColumn("invalid_share", F.col("invalid_lines") / F.col("total_lines"))
    )


def worst_files_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty files with the most invalid lines."""
    per_file = (
        flagged_lines(spark, folder)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if("is_invalid").alias("invalid_lines"),
        )
    )
    return ranked(per_file, [F.desc("invalid_lines"), F.asc("source_file")], 20).select(
        "rank", "source_file", "total_lines", "invalid_lines"
    )


def ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1 in a ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    # At most n rows reach the numbering window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def duplicate_id_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each event id carried by several lines: copies versus conflicting reuse.

    Lines are parsed once and staged with their ids; filters follow the staging.
    """
    parsed = field_checked_lines(spark, folder).select(
        "malformed", "event_id", "raw", "source_file", "line_no", "landed_at"
    )
    parsed = stage(parsed, f"{run_folder(spark, 'id-clusters')}/ids")
    ids = well_formed(parsed).filter(F.col("event_id").isNotNull()).drop("malformed")
    # Few ids repeat, and only their lines are compared by text and file.
    repeated = ids.groupBy("event_id").count().filter("count > 1").select("event_id")
    ids = ids.join(repeated, "event_id")
    return (
        ids.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("raw").alias("distinct_raw"),
            F.count_distinct("source_file").alias("n_files"),
            F.min(log_position()).alias("first"),
        )
        .filter(F.col("occurrences") > 1)
        .select(
            "event_id",
            "occurrences",
            "distinct_raw",
            "n_files",
            F.col("first.source_file").alias("first_source_file"),
            F.col("first.line_no").alias("first_line_no"),
        )
    )


def repeated_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw line texts landed more than once."""
    return (
        lines_of(spark, folder)
        .groupBy("raw")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("source_file").alias("n_files"),
        )
        .filter(F.col("occurrences") > 1)
    )


def unknown_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids the catalog does not know, with their line counts."""
    return (
        well_formed(catalog_checked_lines(spark, folder))
        .filter(F.col("unknown_product"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def catalog_drift_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per known product, lines disagreeing with its catalog name or category."""
    return (
        well_formed(catalog_checked_lines(spark, folder))
        .filter(~F.col("unknown_product"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("name_mismatch").alias("name_mismatches"),
            F.count_if("category_mismatch").alias("category_mismatches"),
        )
    )


def event_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Event type strings in the log that are not allowed types."""
    return (
        well_formed(type_checked_lines(spark, folder))
        .filter(F.col("bad_event_type") & F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def landing_lag_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: event-time span and the delay from newest event to landing."""
    per_file = (
        field_checked_lines(spark, folder)
        .groupBy("source_file")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count("event_time").alias("n_timed"),
            F.min("event_time").alias("min_time"),
            F.max("event_time").alias("max_time"),
        )
        .filter(F.col("n_timed") > 0)
    )
    lag = (
        F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("max_time"))
    ).cast("double") / F.lit(1e6)
    return per_file.select(
        "source_file",
        "landed_at",
        "n_lines",
        "n_timed",
        "min_time",
        "max_time",
        lag.alias("lag_seconds"),
    )


def landing_gaps(
    spark: SparkSession,
    folder: str,
    max_gap_seconds: float = 60.0,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Pauses of a producer: consecutive landed files of one raw-zone folder
    more than ``max_gap_seconds`` apart.

    A live agent closes a file every few seconds, so a long pause between two
    files of its folder points at a producer or agent outage. Files are
    ordered by landing time, ties by path; files still being written are
    left out.
    """
    prepare_session(spark)
    # One row per file, staged: the pairing reads it twice.
    files = stage(
        lines_of(spark, folder)
        .groupBy("source_file")
        .agg(F.max("landed_at").alias("landed_at"))
        .withColumn("folder", F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)),
        f"{run_folder(spark, 'landing-gaps')}/files",
    )
    paired = previous_in_group(files, "folder", "landed_at", "source_file", bucket_seconds)
    gap = (
        F.unix_micros("landed_at") - F.unix_micros("previous_time")
    ).cast("double") / F.lit(1e6)
    return paired.filter(gap > F.lit(float(max_gap_seconds))).select(
        "folder",
        F.col("previous_tie").alias("previous_file"),
        F.col("previous_time").alias("previous_landed_at"),
        "source_file",
        "landed_at",
        gap.alias("gap_seconds"),
    )


def late_event_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, timed lines and how many of them are out of order."""
    work = run_folder(spark, "late-share")
    timed = line_times(spark, folder, work)
    late = out_of_order(timed).select(
        "source_file", "line_no", F.lit(True).alias("late")
    )
    return (
        timed.join(late, ["source_file", "line_no"], "left")
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count("late").alias("n_out_of_order"),
        )
        .withColumn("share", F.col("n_out_of_order") / F.col("n_lines"))
    )


def log_events_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's valid landed events: counts, purchases and time span."""
    events = typed_events(flagged_lines(spark, folder))
    is_purchase = F.col("event_type") == "purchase"
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(is_purchase).alias("n_purchases"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("quantity"))), F.lit(0))
        .cast("bigint")
        .alias("units_purchased"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def daily_product_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed events per day, product and event type."""
    events = typed_events(flagged_lines(spark, folder))
    return events.groupBy("event_date", "product_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").cast("bigint").alias("units"),
    )



# ---------------------------------------------------------------- reference SQL
#
# The same result stated in plain SQL over the tables registered as views by
# name, for checking the job with an independent engine.

LANDING_GAPS_SQL = """
WITH files AS (
    SELECT source_file, MAX(landed_at) AS landed_at,
           regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder
    FROM event_log
    WHERE NOT starts_with(regexp_extract(source_file, '([^/]*)$', 1), '_')
    GROUP BY source_file
), paired AS (
    SELECT folder, source_file, landed_at,
           LAG(source_file) OVER w AS previous_file,
           LAG(landed_at) OVER w AS previous_landed_at
    FROM files WHERE landed_at IS NOT NULL
    WINDOW w AS (PARTITION BY folder ORDER BY landed_at, source_file)
)
SELECT folder, previous_file, previous_landed_at, source_file, landed_at,
       (epoch_us(landed_at) - epoch_us(previous_landed_at)) / 1e6 AS gap_seconds
FROM paired
WHERE (epoch_us(landed_at) - epoch_us(previous_landed_at)) / 1e6 > 60
"""
