"""Line verdicts and the quality report.

``flag_lines`` joins the sequence checks back onto the row checks and
derives each line's verdict, its violation scores and its quarantine
reasons. The joins are on the unique ``(source_file, line_no)`` key and the
joined tables hold only the flagged lines, so adaptive execution usually
broadcasts them and the wide line table is not shuffled at all.

The counters are one global aggregate (partial per task, one final row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contract import COUNTER_COLUMNS
from shoplake.sources.event_log import log_order

LINE_KEY = ["source_file", "line_no"]


def flag_lines(
    checked: DataFrame, repeated: DataFrame, disordered: DataFrame | None = None
) -> DataFrame:
    """Add ``is_duplicate``, scores, ``is_invalid`` and ``reasons`` to
    row-checked lines, and ``is_out_of_order`` if ``disordered`` is given.

    Disorder makes no line invalid, so only reports that count it need it.
    """
    dup = repeated.select(*LINE_KEY, F.lit(True).alias("_dup"))
    df = (
        checked.join(dup, LINE_KEY, "left")
        .withColumn("is_duplicate", F.coalesce("_dup", F.lit(False)))
        .drop("_dup")
    )
    if disordered is not None:
        df = mark_disorder(df, disordered)
    return judge_lines(df)


def mark_disorder(df: DataFrame, disordered: DataFrame) -> DataFrame:
    """Add ``is_out_of_order`` and ``previous_time``."""
    ooo = disordered.select(*LINE_KEY, F.lit(True).alias("_ooo"), "previous_time")
    return (
        df.join(ooo, LINE_KEY, "left")
        .withColumn("is_out_of_order", F.coalesce("_ooo", F.lit(False)))
        .drop("_ooo")
    )


def judge_lines(df: DataFrame) -> DataFrame:
    """Add scores, ``is_invalid`` and ``reasons`` to row-checked lines that have
    ``is_duplicate``."""
    flags = {
        "malformed_json": F.col("malformed"),
        "missing_fields": F.col("required_violation") > 0,
        "non_string_field": F.col("non_string") > 0,
        "bad_price": F.col("bad_price"),
        "bad_quantity": F.col("bad_quantity"),
        "unknown_event_type": F.col("bad_event_type"),
        "duplicate_id": F.col("is_duplicate"),
        "invalid_timestamp": F.col("bad_timestamp"),
        "name_mismatch": F.col("name_mismatch"),
        "category_mismatch": F.col("category_mismatch"),
        "unknown_product": F.col("unknown_product"),
    }
    reasons = F.array_compact(
        F.array(*[F.when(flag, F.lit(code)) for code, flag in flags.items()])
    )
    return (
        df.withColumn("reasons", reasons)
        .withColumn("is_invalid", F.size("reasons") > 0)
        .withColumn("field_violations", field_score())
        .withColumn("catalog_violations", catalog_score())
    )


def _as_int(flag: Column) -> Column:
    return flag.cast("int")


def field_score() -> Column:
    """Field violations of a line: 0 to 10."""
    return (
        F.col("required_violation")
        + F.col("non_string")
        + _as_int(F.col("bad_price"))
        + _as_int(F.col("bad_quantity"))
        + _as_int(F.col("bad_event_type"))
    )


def catalog_score() -> Column:
    """Catalog violations of a line: 0 to 2."""
    return (
        _as_int(F.col("unknown_product"))
        + _as_int(F.col("name_mismatch"))
        + _as_int(F.col("category_mismatch"))
    )


def counter_aggregates() -> list[Column]:
    """The seven counters as aggregate expressions over flagged lines."""

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return [
        F.count(F.lit(1)).alias("total_lines"),
        total(_as_int(F.col("is_invalid"))).alias("invalid_lines"),
        total(_as_int(F.col("is_duplicate"))).alias("duplicate_ids"),
        total(F.col("field_violations")).alias("field_violations"),
        total(_as_int(F.col("bad_timestamp"))).alias("invalid_timestamps"),
        total(F.col("catalog_violations")).alias("catalog_violations"),
        total(_as_int(F.col("is_out_of_order"))).alias("out_of_order"),
    ]


def with_verdict(counters: DataFrame) -> DataFrame:
    """Add ``ok``: a log passes exactly when no line is invalid."""
    return counters.withColumn("ok", F.col("invalid_lines") == 0)


def quality_summary(flagged: DataFrame) -> DataFrame:
    """One row: the seven counters and the verdict (all zero when empty)."""
    return with_verdict(flagged.agg(*counter_aggregates())).select(
        *COUNTER_COLUMNS, "ok"
    )


def per_file_summary(flagged: DataFrame) -> DataFrame:
    """The counters and verdict of each source file."""
    return with_verdict(
        flagged.groupBy("source_file").agg(*counter_aggregates())
    ).select("source_file", *COUNTER_COLUMNS, "ok")


def _problem(order: int, code: str, detail: Column | None = None) -> Column:
    return F.struct(
        F.lit(order).alias("rule_order"),
        F.lit(code).alias("code"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def problem_rows(flagged: DataFrame) -> DataFrame:
    """One row per line and reportable rule that fires on it.

    A malformed line has only its ``malformed_json`` row, since every other
    check is false on it.
    """
    problems = F.array_compact(
        F.array(
            F.when(F.col("malformed"), _problem(1, "malformed_json")),
            F.when(
                F.col("required_violation") > 0,
                _problem(2, "missing_fields", F.array_join("missing_fields", ", ")),
            ),
            F.when(F.col("is_duplicate"), _problem(3, "duplicate_id", F.col("event_id"))),
            F.when(F.col("bad_timestamp"), _problem(4, "invalid_timestamp")),
            F.when(F.col("name_mismatch"), _problem(5, "name_mismatch")),
            F.when(
                F.col("category_mismatch"),
                _problem(6, "category_mismatch", F.col("product_id")),
            ),
            F.when(F.col("unknown_product"), _problem(7, "unknown_product")),
        )
    )
    return flagged.select(
        "source_file", "line_no", "landed_at", F.explode(problems).alias("p")
    ).select(
        "source_file",
        "line_no",
        "landed_at",
        F.col("p.rule_order").cast("int").alias("rule_order"),
        F.col("p.code").alias("code"),
        F.col("p.detail").alias("detail"),
    )


def first_problems(problems: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` problems in log order, numbered from 1."""
    order = [*log_order(), F.col("rule_order").asc()]
    top = problems.orderBy(*order).limit(n)
    # The window runs over at most n rows, so one partition is fine.
    ranked = top.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return ranked.select(
        "position", "source_file", "line_no", "rule_order", "code", "detail"
    )


def type_counts(flagged: DataFrame, *by: str) -> DataFrame:
    """Lines per allowed event type (the exact string of well-formed lines)."""
    return (
        flagged.filter(~F.col("bad_event_type") & ~F.col("malformed"))
        .groupBy(*by, "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
