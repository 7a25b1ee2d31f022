"""Personal data in texts: fixed forms, and identifiers that share their context.

E-mail addresses, IP addresses, payment cards and phone numbers have forms that
are searched for directly. They are the seeds of a bootstrap: the words around
them become patterns, Spark scores the graph of patterns and the values they
surround, and values that reliable patterns surround are personal data of the
same kind, whatever their form. Those values then count as evidence for further
patterns in the next turn, until a turn finds none.

Only values with at least ``LEAST_DIGITS`` digits can be found that way, and
only patterns with ``LEAST_SEEDS`` different known values among mostly known
ones are trusted, so ordinary numbers in ordinary sentences are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.expressions import count_kind, written_spans
from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LEAST_DIGITS = 4
LEAST_SEEDS = 5
#: Share of a trusted pattern's different values that are known.
LEAST_TRUST = 0.7
#: Characters around a value that its patterns are taken from.
CONTEXT_CHARS = 60

# The parts before "@" and before the first dot are found backwards from here,
# which takes linear time on long runs of letters or digits.
EMAIL_END = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_START = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP_END = re.compile(r"(?<=[0-9])(?:\.[0-9]+){3}")
DIGITS = frozenset("0123456789")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_BREAK = r"\s,;:=|<>\"'()"
# Only the start of a run of other characters is tried, so long runs take linear time.
VALUE = re.compile(rf"(?<![^{_BREAK}])[^{_BREAK}0-9]*+[0-9][^{_BREAK}]*+")


def _backwards(text: str, end: re.Pattern, start: frozenset) -> Iterator[tuple[int, int]]:
    """Leftmost matches of one or more ``start`` characters followed by ``end``."""
    taken = at = 0
    while match := end.search(text, at):
        first = match.start()
        while first > taken and text[first - 1] in start:
            first -= 1
        if first == match.start():
            at = first + 1
            continue
        taken = at = match.end()
        yield first, taken


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Sorted ``(start, place in KINDS, end)`` of everything of a fixed form."""
    spans = [(a, 0, b) for a, b in _backwards(text, EMAIL_END, EMAIL_START)]
    for a, b in _backwards(text, IP_END, DIGITS):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text[a:b].split(".")):
            spans.append((a, 1, b))
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0]) if match.end() - match.start() < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c in DIGITS for c in match[0]) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def context_patterns(text: str, start: int, end: int) -> list[int]:
    """Hashes of the words before a value: two, or one and the word after it."""
    left = text[max(0, start - CONTEXT_CHARS) : start].lower().split()[-2:]
    right = text[end : end + CONTEXT_CHARS].lower().split()[:1]
    patterns = [" ".join([*left, "*"])] if len(left) == 2 else []
    if left and right:
        patterns.append(" ".join([left[-1], "*", right[0]]))
    return [xxhash.xxh64_intdigest(p.encode("utf-8", "surrogatepass")) >> 1 for p in patterns]


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Known values and other ones that hold digits, with their patterns."""
    def mention(kind, start, end):
        value = text[start:end].lower().encode("utf-8", "surrogatepass")
        return {
            "start": start,
            "end": end,
            "kind": kind,
            "value": xxhash.xxh64_intdigest(value) >> 1,
            "patterns": context_patterns(text, start, end),
        }

    for start, kind, end in spans:
        yield mention(kind, start, end)
    known, reached = iter(spans), 0
    following = next(known, None)
    for match in VALUE.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".!?"))
        while following and following[0] < end:
            reached = max(reached, following[2])
            following = next(known, None)
        if reached <= start and sum(map(match[0].count, "0123456789")) >= LEAST_DIGITS:
            yield mention(None, start, end)


_SPAN = "struct<start: int, kind: int, end: int>"
_MENTION = "struct<start: int, end: int, kind: int, value: long, patterns: array<long>>"
_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")]))),
        (
            "mentions",
            pa.list_(
                pa.struct(
                    [
                        ("start", pa.int32()),
                        ("end", pa.int32()),
                        ("kind", pa.int32()),
                        ("value", pa.int64()),
                        ("patterns", pa.list_(pa.int64())),
                    ]
                )
            ),
        ),
    ]
)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            spans = base_spans(text)
            named = [dict(zip(("start", "kind", "end"), s)) for s in spans]
            rows.append({"doc_id": doc_id, "spans": named, "mentions": list(_mentions(text, spans))})
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def trusted_patterns(mentions: DataFrame, scratch: Scratch) -> DataFrame:
    """``pattern, kind, trust`` from mentions with ``kind`` where it is known.

    A pattern is trusted for a kind by the scores of the different values it
    surrounds; a value that is not known scores as its best pattern.
    """
    edges = scratch.keep_small(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct(), "edges"
    )
    seeds = mentions.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind"))
    seeds = scratch.keep_small(seeds.withColumn("score", F.lit(1.0)), "seeds")
    values = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    known, patterns = seeds, -1
    for turn in count():
        trusted = scratch.keep_small(
            edges.join(known, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("score"), F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_SEEDS)
            .join(values, "pattern")
            .withColumn("trust", F.col("score") / F.col("values"))
            .where(F.col("trust") >= LEAST_TRUST)
            .select("pattern", "kind", "trust"),
            f"trusted-{turn}",
        )
        # Scores never fall, so patterns only join.
        if trusted.count() == patterns:
            return trusted
        patterns = trusted.count()
        found = (
            edges.join(trusted, "pattern")
            .join(seeds.select("value"), "value", "left_anti")
            .groupBy("value")
            .agg(F.max(F.struct(F.col("trust").alias("score"), "kind")).alias("best"))
            .select("value", "best.kind", "best.score")
        )
        known = seeds.unionByName(found)


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` of fixed form and ``more`` that context gives away.

    Spans are ``(start, kind, end)`` in characters, the end exclusive, with the
    kind's place in ``KINDS``. Null texts are empty. Rows without a ``doc_id``
    get spans of fixed form only; rows that share one share what context finds.
    Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "private")
    searched = scratch.keep(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _search, f"doc_id long, spans array<{_SPAN}>, mentions array<{_MENTION}>"
        ),
        "searched",
    )
    mentions = searched.select("doc_id", F.inline("mentions"))
    trusted = trusted_patterns(mentions, scratch)
    more = (
        mentions.where("kind is null")
        .select("doc_id", "start", "end", F.explode("patterns").alias("pattern"))
        .join(trusted, "pattern")
        .groupBy("doc_id", "start", "end")
        .agg(F.max(F.struct("trust", "kind")).alias("best"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", F.col("best.kind").alias("kind"), "end")).alias("more"))
    )
    return searched.join(more, "doc_id", "left").select(
        "doc_id", "spans", F.coalesce("more", F.expr(f"cast(array() as array<{_SPAN}>)")).alias("more")
    )


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``: counts and digest by form, and all spans."""
    found = find_private_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[
            count_kind(F.col("spans"), k).alias(f"n_{kind}")
            for k, kind in enumerate(KINDS)
        ],
        F.sha2(written_spans(F.col("spans"), KINDS).cast("binary"), 256).alias("base_sha256"),
        written_spans(F.concat("spans", "more"), KINDS).alias("spans"),
    )
