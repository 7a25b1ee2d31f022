"""Phrases whose words stand together far more often than apart.

Texts are gathered into shards of one language, and every shard gets an FM-index over
its words (:mod:`shoplake.llm.word_index`). From a word's interval the index leads to
those of longer phrases, with their counts in the shard; the sums over all shards tell
which phrases are frequent. A phrase can only be so if the two phrases within it that
lack its last or first word are, so each shard extends only those that are frequent in
the whole corpus. Sums are taken by Spark; no task sees more than a shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.merkle_manifest import numbered
from shoplake.llm.scratch import Scratch
from shoplake.llm.word_index import DEPTH, Phrases, packed, unpacked, words_before
from shoplake.sources.tables import read_table

#: Occurrences that make a phrase a candidate.
LEAST_COUNT = 30
#: Share, in percent, of a phrase's occurrences within a longer one that drops it.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
NO_LANGUAGE = "und"
#: Words of a shard. One of a single piece without a mark can be longer.
SHARD_WORDS = 2_000_000
#: Bytes of a text that are split at once.
BLOCK_BYTES = 4_000_000
#: Parts in which a language's phrases are ranked first.
RANKING_PARTS = 256

_MARKS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(_MARKS + b"\t", b"\n" * len(_MARKS) + b" ")
_GAP = re.compile(rb"[ \n]")
_SHARDS = (
    "shard long, lang string, n long, words array<string>, counts array<long>, size long, before binary"
)
#: Bits of a number within a shard, and of a shard's number within its task. A phrase in
#: a shard is named by one long, ``own``, since the pairs of all shards are sorted by Spark.
_NUMBER_BITS = 31
_TASK_SHARD_BITS = 12
#: Bits of a frequent word's id, so that one long holds two of them.
_WORD_BITS = 31


_ARROW = pa.schema(
    [
        ("shard", pa.int64()),
        ("lang", pa.string()),
        ("n", pa.int64()),
        ("words", pa.list_(pa.string())),
        ("counts", pa.list_(pa.int64())),
        ("size", pa.int64()),
        ("before", pa.binary()),
    ]
)


class _Words(dict):
    """Numbers words from 1 as they come; pieces end with 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


class _Shard:
    """Words of one language that are still to be indexed."""

    def __init__(self) -> None:
        self.numbers = _Words({b"": -1, b"\n": 0})
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str, block_bytes: int = BLOCK_BYTES) -> None:
        clean = text.encode("utf-8", "surrogatepass").lower().translate(_CLEAN) + b"\n"
        start = 0
        while start < len(clean):
            gap = _GAP.search(clean, start + block_bytes)
            end = gap.start() if gap else len(clean)
            split = clean[start:end].replace(b"\n", b" \n ").split(b" ")
            numbers = np.fromiter(map(self.numbers.__getitem__, split), np.int32, len(split))
            self.parts.append(numbers[numbers >= 0])
            self.size += len(self.parts[-1])
            start = end

    def rows(self, shard: int, lang: str) -> Iterator[tuple]:
        text = np.concatenate(self.parts)
        # One mark between pieces is enough.
        text = text[(text > 0) | (np.roll(text, 1) > 0)]
        counts = np.bincount(text, minlength=len(self.numbers) - 1)[1:]
        words = [word.decode("utf-8", "surrogatepass") for word in list(self.numbers)[2:]]
        if words:
            yield shard, lang, int(counts.sum()), words, counts, len(text), packed(words_before(text))


def _index(batches: Iterator[pa.RecordBatch], shard_words: int) -> Iterator[pa.RecordBatch]:
    """Shards, numbered so that ``shard`` plus a word's or phrase's number in it is unique."""
    open_shards: dict[str, _Shard] = {}
    following = TaskContext.get().partitionId() << _TASK_SHARD_BITS + _NUMBER_BITS

    def close(lang: str) -> Iterator[pa.RecordBatch]:
        nonlocal following
        shard = open_shards.pop(lang)
        for row in shard.rows(following, lang):
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _ARROW)], schema=_ARROW)
        following += 1 << _NUMBER_BITS

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            shard = open_shards.setdefault(lang, _Shard())
            shard.add(text.as_py())
            if shard.size >= shard_words:
                yield from close(lang)
    for lang in list(open_shards):
        yield from close(lang)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of two frequent words in every shard, and where their intervals begin."""
    for batch in batches:
        for shard, size, before, known in zip(*map(batch.column, ("shard", "size", "before", "known"))):
            single = Phrases.of_one_word(unpacked(before.as_py(), size.as_py()))
            ids = np.zeros(single.first[-1] + 1, np.int64)
            ids[known.values.field("number").to_numpy()] = known.values.field("id").to_numpy()
            words = ids[single.first]
            extends = single.extends(words[single.starts] > 0)
            double = single.longer()
            found = np.flatnonzero(extends[double.starts])
            at = double.starts[found]
            pair = words[at] << _WORD_BITS | words[double.following[at]]
            columns = [shard.as_py() + found, pair, double.count[found]]
            yield pa.record_batch([pa.array(c) for c in columns], ["own", "pair", "n"])


def _longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of three words and more in which all pairs are frequent."""
    for batch in batches:
        for size, before, known in zip(*map(batch.column, ("size", "before", "known"))):
            phrases = Phrases.of_one_word(unpacked(before.as_py(), size.as_py())).longer()
            place = known.values.field("number").to_numpy()
            kept = np.zeros(len(phrases.starts), bool)
            kept[place] = True
            pairs = np.zeros(len(phrases.starts), np.int64)
            pairs[place] = known.values.field("pair").to_numpy()
            pair = pairs[phrases.number]
            for length in range(3, DEPTH + 1):
                extends, phrases = phrases.extends(kept), phrases.longer()
                kept = extends[phrases.starts]
                at = phrases.starts[kept]
                # The last word or the last two, after the first two.
                rest = phrases.following[phrases.following[at]] if length == DEPTH else phrases.following[at]
                tail = pair[rest] if length == DEPTH else pair[rest] & (1 << _WORD_BITS) - 1
                columns = [pair[at], tail, phrases.count[kept]]
                yield pa.record_batch([pa.array(c) for c in columns], ["pair", "tail", "n"])


def _ids(*pairs: Column) -> Column:
    """The ids of all words in ``pairs``, which hold two each or one."""
    last = F.lit((1 << _WORD_BITS) - 1)
    halves = [half for pair in pairs for half in (F.shiftright(pair, _WORD_BITS), pair.bitwiseAND(last))]
    return F.filter(F.array(*halves), lambda word: word > 0)


def _frequent(in_shards: DataFrame, *key: str) -> DataFrame:
    """Rows of what is frequent in all shards together, with the ``total``.

    Each ``key`` has at most a row for every shard. All its rows get the same ``id``;
    the one with ``leads`` stands for the rest.
    """
    same = Window.partitionBy(*key)
    return (
        in_shards.withColumns({"total": F.sum("n").over(same), "id": F.min("own").over(same)})
        .where(F.col("total") >= LEAST_COUNT)
        .withColumn("leads", F.col("id") == F.col("own"))
        .drop("n")
    )


def frequent_phrases(
    docs: DataFrame, scratch: Scratch, shard_words: int = SHARD_WORDS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Languages, their frequent words, and all frequent phrases of ``docs``.

    The tables are ``lang, n``, with all words counted; ``id, lang, word``; and
    ``ids, n``, with the ids of a phrase's words, single words included.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    shards = scratch.keep(texts.mapInArrow(lambda b: _index(b, shard_words), _SHARDS), "shards")
    languages = scratch.keep(shards.groupBy("lang").agg(F.sum("n").alias("n")), "languages")

    def with_known(found: DataFrame, *columns: str) -> DataFrame:
        number = F.col("own").bitwiseAND(F.lit((1 << _NUMBER_BITS) - 1)).cast("int").alias("number")
        known = found.groupBy((F.col("own") - number).alias("shard")).agg(
            F.collect_list(F.struct(number, *columns)).alias("known")
        )
        return shards.select("shard", "size", "before").join(known, "shard")

    entries = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    in_shards = entries.select(
        (F.col("shard") + F.col("place") + 1).alias("own"), "lang",
        F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"),
    )
    words = scratch.keep(_frequent(in_shards, "lang", "word"), "words")
    # Small numbers make short rows, and the phrases of all shards are many.
    leading = words.where("leads").select(F.col("id").alias("_own"), "lang", "word", "total")
    leading = numbered(leading, ["_own"], scratch, "numbered").withColumn("id", F.col("place") + 1)
    leading = scratch.keep(leading.drop("place"), "frequent-words")
    if leading.count() >> _WORD_BITS:
        raise OverflowError("more frequent words than ids")
    words = words.select("own", F.col("id").alias("_own")).join(leading.select("_own", "id"), "_own")
    pairs = with_known(words, "id").mapInArrow(_pairs, "own long, pair long, n long")
    pairs = scratch.keep(_frequent(pairs, "pair"), "pairs")
    longer = with_known(pairs, "pair").mapInArrow(_longer, "pair long, tail long, n long")
    longer = longer.groupBy("pair", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    phrases = (
        leading.select(F.array("id").alias("ids"), F.col("total").alias("n"))
        .unionByName(pairs.where("leads").select(_ids(F.col("pair")).alias("ids"), F.col("total").alias("n")))
        .unionByName(longer.select(_ids(F.col("pair"), F.col("tail")).alias("ids"), "n"))
    )
    phrases = scratch.keep(phrases, "phrases")
    for table in ("shards", "words", "numbered", "pairs"):
        scratch.drop(table)
    return languages, leading.select("id", "lang", "word"), phrases


def _exact(number: str | Column) -> Column:
    """A long whose products do not overflow."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(19,0)")


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """``ids, a, l, r, score`` of the phrases that no longer one covers.

    A phrase's score is that of its weakest cut in two: how often it occurs, ``a``,
    against how often its parts do, ``l`` and ``r``.
    """
    size = F.size("ids")
    # The longer phrase with most occurrences has one word more.
    wider = (
        phrases.where(size > 2)
        .select("n", F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"))
        .groupBy("ids")
        .agg(F.max("n").alias("within"))
    )
    covered = 100 * _exact("within") >= COVERED_PERCENT * _exact("a")
    candidates = (
        phrases.where(size > 1)
        .withColumnRenamed("n", "a")
        .join(wider, "ids", "left")
        .where(~F.coalesce(covered, F.lit(False)))
    )
    cuts = candidates.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, size).alias("right")
    )
    left = phrases.select(F.col("ids").alias("left"), F.col("n").alias("l"))
    right = phrases.select(F.col("ids").alias("right"), F.col("n").alias("r"))
    score = F.call_function("div", SCORE_SCALE * _exact("a"), _exact("l") + _exact("r"))
    return (
        cuts.join(left, "left")
        .join(right, "right")
        .groupBy("ids", "a")
        .agg(F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut"))
        .select("ids", "a", "cut.l", "cut.r", "cut.score")
    )


def collocations(docs: DataFrame, top: int = TOP, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of two to four words in every language of ``docs``.

    ``n`` is the number of words in the language. A null ``lang`` is ``und``, a null
    text has no words, repeated rows count as often as they are there, and other columns
    are ignored. Languages without a frequent phrase have no row.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    languages, words, phrases = frequent_phrases(docs, scratch, shard_words)
    scored = scored_phrases(phrases).withColumn("id", F.col("ids")[0]).join(words, "id")
    scored = scored.withColumnRenamed("word", "phrase")
    for place in range(1, DEPTH):
        following = words.select(F.col("id").alias("_id"), F.col("word").alias("_word"))
        scored = (
            scored.join(following, F.get("ids", F.lit(place)) == F.col("_id"), "left")
            .withColumn("phrase", F.concat_ws(" ", "phrase", "_word"))
            .drop("_id", "_word")
        )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    for group in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        scored = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return scored.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
