"""Secrets in texts: known forms, and strings that look random.

Assignments to names like ``password`` or ``api_key``, access keys and long hex
strings are found by their form. Other long strings are judged by two character
Markov models, one of random strings and one of ordinary identifiers: a string
is a secret if the first explains its letter pairs much better. Both models are
trained on labelled strings of the corpus itself: the values of the known forms
are random, long words and names built of words and numbers are not. How such
names change between letters, digits and signs is learnt apart from their letters,
as words are far more common; without any names, every change is as likely.

Everything here is built from Spark's own functions and runs in the JVM.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.expressions import count_below, count_kind, let, running, written_spans
from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
    r"([A-Za-z0-9+/_.=-]+)"
)
LEAST_ASSIGNED = 6
# Runs too short for a secret hold no longer one, so the length is part of these.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings that the models judge: long, and with a digit.
JUDGED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}+"
_PART = r"(?:[A-Za-z]++[0-9]{0,4}+|[0-9]{1,8}+)"
#: Words, and names, dates and paths of words and numbers.
IDENTIFIER = (
    rf"(?<![A-Za-z0-9+/_=.-]){_PART}(?:[_/.-]{_PART}){{0,30}}+(?![A-Za-z0-9+/_=-])"
)
LEAST_IDENTIFIER = 8
ALPHABET = string.ascii_letters + string.digits + "+/_=-."
#: Weight of a letter's overall frequency against that after the letter before.
BACKOFF_PAIRS = 20.0
#: Mean log-likelihood ratio per letter pair from which a string is random.
LEAST_RATIO = 0.7


def _spans(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """``(start, kind, end, value)`` of all matches, from what lies between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))

    def place(matches: Column) -> Column:
        lengths = F.transform(matches, F.char_length)
        gaps = F.transform(F.split(text, pattern, -1), F.char_length)
        steps = F.zip_with(lengths, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, gap: m + gap)
        return F.transform(
            F.arrays_zip(
                lengths.alias("length"), values.alias("value"), running(steps, lambda a, b: a + b).alias("end")
            ),
            lambda m: F.struct(
                (m["end"] - m["length"]).alias("start"),
                F.lit(kind).alias("kind"),
                m["end"].alias("end"),
                m["value"].alias("value"),
            ),
        )

    empty = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    return F.when(text.rlike(pattern), let(whole, place)).otherwise(empty)


def _apart(judged: Column, spans: Column) -> Column:
    """Those of ``judged`` that overlap none of ``spans``."""

    def among(ordered: Column) -> Column:
        starts = F.transform(ordered, lambda s: s["start"])
        reached = running(F.transform(ordered, lambda s: s["end"]), F.greatest)
        return let(starts, lambda starts: let(reached, lambda reached: F.filter(
            judged,
            lambda s: F.coalesce(
                F.get(reached, count_below(starts, s["end"]) - 1) <= s["start"], F.lit(True)
            ),
        )))

    none = (F.size(judged) == 0) | (F.size(spans) == 0)
    return F.when(none, judged).otherwise(let(F.array_sort(spans), among))


def _pairs(strings: DataFrame) -> DataFrame:
    """How often each letter pair occurs in column ``value``, in words and elsewhere."""

    def pairs(string: Column) -> Column:
        letters, following = string["letters"], F.size(string["letters"]) - 1
        return F.zip_with(
            F.slice(letters, F.lit(1), following),
            F.slice(letters, F.lit(2), following),
            lambda a, b: F.struct(F.concat(a, b).alias("pair"), string["mixed"].alias("mixed")),
        )

    # All that a pair needs is in its own row, which would else carry the whole string.
    string = F.struct(
        F.split("value", "").alias("letters"), (~F.col("value").rlike("^[A-Za-z]+$")).alias("mixed")
    )
    return (
        strings.groupBy("value")
        .agg(F.count("*").alias("n"))
        .select("n", F.explode(let(string, pairs)).alias("found"))
        .groupBy("found.pair", "found.mixed")
        .agg(F.sum("n").alias("n"))
    )


def _shares(counts: list[float], overall: list[float]) -> list[float]:
    """Share of each of ``counts``, drawn to the ``overall`` ones where they are few."""
    every = sum(counts) + BACKOFF_PAIRS
    return [(n + BACKOFF_PAIRS * o / sum(overall)) / every for n, o in zip(counts, overall)]


def train_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio of every letter pair, the first letter's row first.

    Both tables have strings in column ``value``. Only counts of letter pairs
    leave the executors, which number at most twice the alphabet's square.
    """
    groups = [range(52), range(52, 62), range(62, len(ALPHABET))]
    group_of = [g for g, members in enumerate(groups) for _ in members]
    tables = []
    for strings in (random, ordinary):
        counts = [[0] * len(ALPHABET) for _ in ALPHABET]
        changes = [[0] * len(groups) for _ in groups]
        usable = strings.where(F.col("value").rlike(r"^[A-Za-z0-9+/_=.-]{2,}$"))
        for pair, mixed, n in _pairs(usable).collect():
            a, b = map(ALPHABET.index, pair)
            counts[a][b] += n
            changes[group_of[a]][group_of[b]] += n * mixed
        tables.append((counts, [1 + sum(column) for column in zip(*counts)], changes))
    (counts, seen, _), (words, word_letters, changes) = tables
    ratios = []
    for a, row in enumerate(counts):
        change = _shares(changes[group_of[a]], [1] * len(groups))
        usual = [
            change[g] * share
            for g, m in enumerate(groups)
            for share in _shares(words[a][m.start : m.stop], word_letters[m.start : m.stop])
        ]
        ratios += [math.log(x / y) for x, y in zip(_shares(row, seen), usual)]
    return ratios


def randomness(value: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio of the letter pairs in ``value``."""
    places = F.transform(F.split(value, ""), lambda letter: F.position(letter, F.lit(ALPHABET)) - 1)
    total = lambda places: F.aggregate(
        F.sequence(F.lit(1), F.size(places) - 1),
        F.lit(0.0),
        lambda s, i: s + F.get(ratios, F.get(places, i - 1) * len(ALPHABET) + F.get(places, i)),
    )
    return let(places, total) / (F.char_length(value) - 1)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` of known forms and ``more`` that look random.

    One row per row of ``docs``. Spans are ``(start, kind, end, value)`` in
    characters, the end exclusive, with the kind's place in ``KINDS``; an
    assignment's value is what is assigned. Null texts are empty; other columns
    are ignored. A corpus without secrets of known form trains a model of evenly
    random strings.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = lambda s: F.char_length(s["value"]) >= LEAST_ASSIGNED
    searched = scratch.keep(
        docs.select(
            "doc_id",
            F.concat(
                F.filter(_spans(text, ASSIGN, 0, 1), long_enough),
                _spans(text, ACCESS, 1),
                _spans(text, HEX, 2),
            ).alias("spans"),
            _spans(text, JUDGED, 3).alias("judged"),
        ),
        "searched",
    )
    unknown = F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    ratios = train_ratios(
        searched.select(F.explode("spans.value").alias("value")).distinct(),
        docs.select(
            F.explode(F.regexp_extract_all(unknown, F.lit(IDENTIFIER), F.lit(0))).alias("value")
        ).where((F.char_length("value") >= LEAST_IDENTIFIER) & ~F.col("value").rlike("^[0-9]+$")),
    )
    table = F.array(*map(F.lit, ratios))
    random = F.filter(
        _apart(F.col("judged"), F.col("spans")),
        lambda s: randomness(s["value"], table) >= LEAST_RATIO,
    )
    return searched.select("doc_id", "spans", random.alias("more"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``: counts and digest by form, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[
            count_kind(F.col("spans"), k).alias(f"n_{kind}")
            for k, kind in enumerate(KINDS[:3])
        ],
        F.sha2(written_spans(F.col("spans"), KINDS).cast("binary"), 256).alias("base_sha256"),
        written_spans(F.concat("spans", "more"), KINDS).alias("spans"),
    )
