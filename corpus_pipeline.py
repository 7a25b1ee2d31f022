"""From raw documents to token ids: the stages a training corpus goes through.

Each stage is a function of the session, the documents that the stage before
kept, and the data folder with the other tables. :func:`run` writes every
stage's result to the shared folder before the next one reads it, so that a lost
executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.byte_bpe import encode_texts
from shoplake.llm.line_chunks import without_repeated_chunks
from shoplake.llm.mixing import mixed_documents
from shoplake.llm.scratch import Scratch
from shoplake.llm.simhash import keep_one_per_group
from shoplake.llm.toxicity import without_toxic
from shoplake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models, learnt from ``labels``, don't reject."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without line chunks that occurred before, and ``n_chars`` to match.

    Documents that have nothing else are dropped.
    """
    cut = without_repeated_chunks(docs)
    changed = F.col("removed_lines") > 0
    return (
        cut.where(~changed | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")))
        .select(docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and where in the text each begins."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, folder), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
