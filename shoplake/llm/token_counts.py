"""How many tokens texts have, with every count kept for the next run.

Counts are stored in a cache: a folder of Parquet files with the digest of a text,
the digest of the tokenizer that was asked, and the count. Texts are looked up by
digest; only those that no run has seen are encoded, one of each, and their counts
are added to the cache. Runs that are killed leave it as it was, and counts that two
runs add at once are read as one.

The digest is that of the text as tokenizers see it: a null text is an empty one.
Case, white space and Unicode form all change counts and are left alone.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens above which a text does not fit a model's input.
TOKEN_LIMIT = 1024
#: Parts that the rows of one text are dealt to, as a text may be most of a table.
PARTS = 64
#: Characters of a text that are split into words at once.
BLOCK_CHARS = 1_000_000
#: Words whose counts one worker remembers, and the longest of them.
REMEMBERED = 2_000_000
LONGEST_REMEMBERED = 100

#: White space of Unicode's property of that name.
_SPACE = r"\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
WORD_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def tokenizer_digest(definition: bytes) -> str:
    """Names a tokenizer by its file's content, and the libraries that read it."""
    libraries = f"tokenizers {tokenizers.__version__} sentencepiece {sentencepiece.__version__} "
    return hashlib.sha256(libraries.encode() + definition).hexdigest()


def _counts_by_word(tokenizer: dict) -> bool:
    """Whether a text's tokens are those of its words, each with the space before it.

    So it is where a byte-level tokenizer splits texts by its usual pattern, which
    never goes from other characters on into white space, and finds special tokens
    wherever they stand.
    """
    splitter = tokenizer["pre_tokenizer"] or {}
    return (
        tokenizer["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and tokenizer["model"].get("dropout") is None
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{_SPACE}]", t["content"])
            for t in tokenizer["added_tokens"]
        )
    )


class TokenCounter:
    """Counts tokens as the tokenizer's library does, without begin or end tokens.

    ``definition`` is the content of a JSON file of the tokenizers library or of a
    model file of sentencepiece.
    """

    def __init__(self, definition: bytes) -> None:
        self.by_word = False
        if not definition.lstrip().startswith(b"{"):
            model = sentencepiece.SentencePieceProcessor(model_proto=definition)
            self._encode = lambda texts: map(len, model.encode(texts, num_threads=1))
        else:
            tokenizer = tokenizers.Tokenizer.from_str(definition.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.by_word = _counts_by_word(json.loads(tokenizer.to_str()))
            self._encode = lambda texts: map(
                len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            )
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not self.by_word:
            return next(iter(self._encode([text])))
        total = start = 0
        while start < len(text):
            cut = WORD_END.search(text, start + BLOCK_CHARS)
            end = cut.end() if cut else len(text)
            total += self._count_words(WORD.findall(text, start, end))
            start = end
        return total

    def _count_words(self, words: list[str]) -> int:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        counts = list(map(self._known.get, words))
        if None not in counts:
            return sum(counts)
        unseen = [word for word, n in zip(words, counts) if n is None]
        distinct = list(dict.fromkeys(unseen))
        new = dict(zip(distinct, self._encode(distinct)))
        self._known |= {word: n for word, n in new.items() if len(word) <= LONGEST_REMEMBERED}
        return sum(n for n in counts if n is not None) + sum(map(new.__getitem__, unseen))


def _counting(definition: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(definition.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return count


def read_cache(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``digest, n_tokens`` of all texts that this ``tokenizer`` has counted."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return stored.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, path: str, cache: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` of every row of ``docs``.

    ``path`` names the tokenizer's file, and ``cache`` the folder with earlier counts,
    made where there is none. Without it the run has a cache of its own. Null texts are empty. Rows that share a ``doc_id``, or
    have none, are counted like any others; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-counts")
    with open(path, "rb") as file:
        definition = file.read()
    tokenizer = tokenizer_digest(definition)
    cache = cache or f"{scratch.folder}/cache"
    nothing = spark.createDataFrame([], CACHE_SCHEMA)
    nothing.write.mode("append").partitionBy("tokenizer").parquet(cache)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    rows = scratch.keep(
        texts.select(
            "doc_id",
            "digest",
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"),
        ),
        "rows",
    )
    parts = scratch.keep(rows.groupBy("digest", "part").agg(F.min("doc_id").alias("doc_id")), "parts")
    unseen = (
        parts.groupBy("digest")
        .agg(F.min("doc_id").alias("_doc"))
        .join(read_cache(spark, cache, tokenizer), "digest", "left_anti")
        .withColumnRenamed("digest", "_digest")
    )
    one_of_each = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("digest") == F.col("_digest"))
    new = (
        texts.join(unseen, one_of_each, "left_semi")
        .select("digest", "text")
        .mapInArrow(_counting(spark.sparkContext.broadcast(definition)), "digest binary, n_tokens long")
    )
    new.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = parts.select("digest", "part").join(read_cache(spark, cache, tokenizer), "digest")
    return rows.join(counts, ["digest", "part"]).select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tokens of all ``documents``, and which have more than ``TOKEN_LIMIT``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = count_tokens(read_table(spark, folder, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
