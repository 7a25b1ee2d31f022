"""Document fingerprints that estimate how much of one text another contains.

A text's sketch holds every hash of its five-word shingles that lies below a
fixed share of the hash range. Unlike a sketch of fixed length it grows with
the text, so a short text can be found inside a very long one, and the sketch
of two joined texts is the union of theirs (but for the shingles that span the
seam). A text without any hash in that share keeps its smallest one, so every
text has a sketch and equal texts have equal ones.

Everything here is built from Spark's own functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.expressions import let
from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

SHINGLE_WORDS = 5
#: Share of the hash range that sketches keep: one shingle in four.
KEPT_SHARE = 0.25
WHITE_SPACE = " \t\n\x0b\f\r"


def sketch(
    text: Column, *, shingle_words: int = SHINGLE_WORDS, kept_share: float = KEPT_SHARE
) -> Column:
    """Sorted array of the shingle hashes that ``text`` keeps; null is empty.

    Of every kept hash the array holds the low 32 bits, which the choice of hashes
    leaves random.

    Words are split at ASCII white space. A text of fewer words than a shingle
    is one shingle.
    """
    bound = int(-(2**63) + kept_share * 2**64)
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), r"[ \t-\r]+")

    def shingles(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - shingle_words, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(shingle_words)]),
        )

    return let(
        let(F.transform(words, lambda w: F.xxhash64(w)), shingles),
        lambda every: F.sort_array(
            F.array_distinct(
                F.transform(
                    F.array_append(F.filter(every, lambda h: h < F.lit(bound)), F.array_min(every)),
                    lambda h: F.shiftright(F.shiftleft(h, 32), 32).cast("int"),
                )
            )
        ),
    )


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def as_text(sketched: Column) -> Column:
    """A sketch as a string of 8 hex digits per hash."""
    digits = lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.lower(F.array_join(F.transform(sketched, digits), ""))


def following_ids(ids: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, next_id`` in ascending order, the last followed by the first.

    Rows of ``ids`` are dealt to tasks by ranges of ``doc_id``; each finds
    followers within its range, and one row per range joins the ranges up.
    """
    dealt = scratch.keep(
        ids.where("doc_id is not null")
        .distinct()
        .repartitionByRange("doc_id")
        .withColumn("span", F.spark_partition_id()),
        "ids",
    )
    spans = dealt.groupBy("span").agg(F.min("doc_id").alias("first_id"))
    in_order = Window.orderBy("span")
    joints = spans.select(
        "span",
        F.coalesce(
            F.lead("first_id").over(in_order),
            F.min("first_id").over(Window.partitionBy()),
        ).alias("after"),
    )
    within = dealt.withColumn(
        "next_id", F.lead("doc_id").over(Window.partitionBy("span").orderBy("doc_id"))
    )
    return within.join(joints, "span").select(
        "doc_id", F.coalesce("next_id", "after").alias("next_id")
    )


def fingerprint_documents(docs: DataFrame, **settings) -> DataFrame:
    """``doc_id, sketch`` for every row; repeated rows are kept, null text is empty."""
    return docs.select("doc_id", sketch(F.col("text"), **settings).alias("sketch"))


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, set against an edited text and the next document.

    The edited text has its last quarter replaced by as many leading characters
    of the next document in ascending ``doc_id`` (all of it if it is shorter;
    the first follows the last). Rows without a ``doc_id`` have no place in
    that order and are left out. If several rows share a ``doc_id``, each is
    compared with each row of the next. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "sketches")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    order = scratch.keep(following_ids(texts.select("doc_id"), scratch), "order")
    sizes = scratch.keep(
        texts.select("doc_id", F.char_length("text").cast("long").alias("n_chars")).distinct(),
        "sizes",
    )
    cuts = (
        order.join(sizes, "doc_id")
        .groupBy(F.col("next_id").alias("doc_id"))
        .agg(
            F.min(F.col("doc_id")).alias("before_id"),
            F.max(F.floor(F.col("n_chars") / 4)).alias("cut"),
        )
    )
    heads = texts.join(cuts, "doc_id").select(
        F.col("before_id").alias("doc_id"),
        F.col("doc_id").alias("next_id"),
        F.expr("left(text, cast(cut as int))").alias("head"),
    )
    n = F.char_length("text").cast("long")
    edited = F.concat(
        F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 4) as int))"),
        F.expr("left(head, cast(floor(char_length(text) / 4) as int))"),
    )
    both = scratch.keep(
        texts.join(heads, "doc_id").select(
            "doc_id",
            "next_id",
            n.alias("n_chars"),
            F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
            sketch(F.col("text")).alias("own"),
            sketch(edited).alias("edited"),
        ),
        "sketches",
    )
    following = both.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return both.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        containment(F.col("own"), F.col("edited")).alias("near_edited"),
        containment(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents``, with their likeness to near and far texts."""
    return fingerprints_with_edits(read_table(spark, folder, "documents"))
