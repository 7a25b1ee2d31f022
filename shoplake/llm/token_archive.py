"""Token ids of a corpus, compressed in blocks that can be read on their own.

An archive is a folder of Parquet files. Every row is a block of whole
documents in ascending ``doc_id`` order, whose ids are range-coded (see
:mod:`shoplake.llm.range_coder`). A block resets the models, carries a CRC-32
of its ids and is decoded without any other block, so readers split an archive
as they like and a damaged block is noticed and costs only itself.

``part`` and ``block`` order the blocks: parts are ranges of ``doc_id``.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.pieces import PieceTable
from shoplake.llm.range_coder import decode_block, encode_block
from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Id that ends every document.
END_ID = 1
#: A block closes with the document that reaches this many ids.
BLOCK_IDS = 1 << 20
#: Characters tokenised together.
BATCH_CHARS = 1_000_000

BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<long>, lengths array<long>, "
    "vocabulary int, crc32 long, payload binary"
)


#: Parts words that are tokenised together, and always has a token of its own.
MARK = "~"
#: Words tokenised as one text.
JOINED_WORDS = 256

#: A full stop or comma that ends a word after a letter.
CLOSING_MARK = re.compile(r"[.,](?=[ \n]|$)(?<=[^\W\d_].)")


class WordTokenizer:
    """Ids of whole texts, with the library called once per distinct word.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words. It lower-cases, and makes a full stop or comma
    after a letter a token of its own; doing both before the lookup leaves far
    fewer distinct words. (A capital sigma is lower-cased by its place in a
    word here but not in the library, which then gets such texts as they are.)
    """

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_buffer(definition)
        self.library.encode_special_tokens = True
        self.vocabulary = self.library.get_vocab_size()
        (self.mark,) = self.library.encode(MARK, add_special_tokens=False).ids
        self.words = PieceTable(self._encode_words)

    def _library_ids(self, texts: list[str]) -> Iterator[list[int]]:
        return (e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False))

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each word. A call of the library costs more than most words do."""
        alone = self._library_ids([w for w in words if MARK in w])
        joined = self._encode_joined([w for w in words if MARK not in w])
        return (next(alone if MARK in w else joined) for w in words)

    def _encode_joined(self, words: list[str]) -> Iterator[list[int]]:
        runs = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        for ids in self._library_ids([f" {MARK} ".join(run) + f" {MARK}" for run in runs]):
            start = 0
            while start < len(ids):
                end = ids.index(self.mark, start)
                yield ids[start:end]
                start = end + 1

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each text has."""
        words, ends = [], []
        for text in texts:
            if "\u03a3" not in text:
                text = text.lower()
            words += CLOSING_MARK.sub(r" \g<0>", text).replace("\n", " ").split(" ")
            ends.append(len(words))
        ids, per_word = self.words.ids(words)
        return ids, np.diff(np.concatenate([[0], np.cumsum(per_word)])[ends], prepend=0)


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: bytes) -> WordTokenizer:
    """This worker's tokenizer, kept from task to task."""
    return WordTokenizer(definition)


def _with_end(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), END_ID)


def _blocks(batches: Iterator[pa.RecordBatch], definition, block_ids: int):
    tokenizer = _tokenizer(definition.value)
    part, number = TaskContext.get().partitionId(), 0
    doc_ids, lengths, ids, held = [], [], [], 0

    def close():
        flat = np.concatenate(ids)
        row = {
            "part": part,
            "block": number,
            "doc_ids": doc_ids,
            "lengths": lengths,
            "vocabulary": tokenizer.vocabulary,
            "crc32": zlib.crc32(flat.astype("<u4").tobytes()),
            "payload": encode_block(flat, tokenizer.vocabulary),
        }
        return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCK)

    def groups():
        texts, names, chars = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                texts.append(text.as_py() or "")
                names.append(doc_id.as_py())
                chars += len(texts[-1])
                if chars >= BATCH_CHARS:
                    yield names, texts
                    texts, names, chars = [], [], 0
        if texts:
            yield names, texts

    for names, texts in groups():
        flat, counts = tokenizer.encode(texts)
        flat, counts = _with_end(flat, counts), counts + 1
        ends = np.cumsum(counts)
        first = 0
        while first < len(names):
            # The documents up to the one that fills the block.
            last = int(np.searchsorted(ends, ends[first] - counts[first] + block_ids - held)) + 1
            last = min(last, len(names))
            doc_ids += names[first:last]
            lengths += counts[first:last].tolist()
            ids.append(flat[ends[first] - counts[first] : ends[last - 1]])
            held += len(ids[-1])
            first = last
            if held >= block_ids:
                yield close()
                number += 1
                doc_ids, lengths, ids, held = [], [], [], 0
    if held:
        yield close()


_ARROW_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("vocabulary", pa.int32()),
        ("crc32", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def write_archive(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    *,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write the ids of all ``docs`` to the new archive ``path``.

    Documents come in ascending ``doc_id`` order, null first. Null texts are
    empty and have only the end id; repeated rows are all written; other
    columns are ignored. ``tokenizer_file`` defaults to ``word_bpe_49k.json``
    in the folder ``TOKENIZER_DIR``.
    """
    source = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(source, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(lambda b: _blocks(b, definition, block_ids), BLOCK_SCHEMA)
        .write.option("compression", "uncompressed")
        .option("parquet.block.size", 32 << 20)
        .parquet(path)
    )


def open_block(doc_ids: list, lengths: list, vocabulary: int, crc32: int, payload: bytes):
    """The ids of a block and where each document ends; fails if it is damaged."""
    ends = np.cumsum(lengths)
    ids = decode_block(payload, int(ends[-1]), vocabulary).astype("<u4")
    if zlib.crc32(ids.tobytes()) != crc32:
        raise ValueError(f"damaged token block: documents {doc_ids[0]} to {doc_ids[-1]}")
    return ids, ends


def _documents(batches: Iterator[pa.RecordBatch], digest: bool):
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].as_py() for name in batch.schema.names}
            place = row.pop("part"), row.pop("block")
            ids, ends = open_block(**row)
            n, starts = len(ends), ends - row["lengths"]
            if digest:
                content = pa.array(
                    [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64()
                )
            else:
                content = pa.ListArray.from_arrays(
                    pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(ids.astype(np.int32))
                )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([place[0]] * n, pa.int32()),
                    pa.array([place[1]] * n, pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    content,
                ],
                names=["part", "block", "doc_id", "start", "n_tokens", "content"],
            )


def _read(spark: SparkSession, path: str, digest: bool) -> DataFrame:
    """Documents of an archive, with ``start`` counted over all of it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    kind = "long" if digest else "array<int>"
    found = blocks.mapInArrow(
        lambda b: _documents(b, digest),
        f"part int, block int, doc_id long, start long, n_tokens long, content {kind}",
    )
    # Ids before each block: sums over parts first, then within each part.
    sizes = blocks.select(
        "part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")
    )
    before = lambda window: F.coalesce(
        F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    parts = (
        sizes.groupBy("part")
        .agg(F.sum("n").alias("n"))
        .select("part", before(Window.orderBy("part")).alias("part_start"))
    )
    starts = (
        sizes.withColumn("block_start", before(Window.partitionBy("part").orderBy("block")))
        .join(parts, "part")
        .select("part", "block", (F.col("part_start") + F.col("block_start")).alias("before"))
    )
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "content"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the archive.

    ``start`` counts the ids of all documents before it.
    """
    return _read(spark, path, digest=False).withColumnRenamed("content", "ids")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_archive`, with ``ids_crc32`` instead of the ids.

    It is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    return _read(spark, path, digest=True).withColumnRenamed("content", "ids_crc32")


def document_token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` to an archive and read every document back."""
    path = f"{Scratch(spark, 'tokens').folder}/archive"
    write_archive(read_table(spark, folder, "documents"), path)
    return read_checksums(spark, path)
