"""Removing passages that a corpus repeats.

Texts are split into pieces at line ends, and within lines at sentence ends, so
that a passage is also found where it was pasted into running text. Rolling hashes
over the hashes of pieces choose the chunks: of all runs of ``CHUNK_WORDS`` words
within the next ``LEAST_WORDS`` words, the one with the smallest hash is a chunk. So
every passage holds a chunk that depends on nothing outside, and the same chunks
arise wherever it was pasted.

A chunk that occurred before is extended both ways while the pieces around it are
equal too. If that makes ``LEAST_WORDS`` words, it is a repeated passage. Two
neighbouring lines may have fewer, if both have letters or digits; the closing
brackets of different functions stay. Of every passage the first occurrence
stays, by ``doc_id`` and place; later ones go.

Hashes only select what may be repeated. A piece goes because its bytes are equal
to those at the place it repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplake.llm.pieces import spread
from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

#: Words that make a run of sentences a passage; fewer may meet by chance.
LEAST_WORDS = 20
#: Words that a chunk has at least.
CHUNK_WORDS = 8
#: What parts pieces: a line end, or the space after a sentence.
_BETWEEN = re.compile(rb"(\n|(?<=[.!?])[ \t]+)")
_LETTER = re.compile(rb"[0-9A-Za-z\x80-\xff]")
_FACTOR = 0x9E3779B97F4A7C15
#: Text that a task holds in pieces at once, in bytes; a longer text is taken alone.
GROUP_BYTES = 1 << 20
#: Low bits of a neighbour's number that hold its words, up to as many.
_WORD_BITS = 31


def split_pieces(text: bytes) -> tuple[list[bytes], list[int]]:
    """The pieces of ``text`` that aren't blank, and the number of each one's line."""
    parts = _BETWEEN.split(text)
    pieces, lines, line = [], [], 0
    for i in range(0, len(parts), 2):
        if i and parts[i - 1] == b"\n":
            line += 1
        if parts[i].strip():
            pieces.append(parts[i])
            lines.append(line)
    return pieces, lines


class Rolling:
    """Hashes of runs of pieces, each from two sums over all pieces before."""

    def __init__(self, hashes: np.ndarray) -> None:
        n = len(hashes)
        power = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * power(_FACTOR)[:-1], dtype=np.uint64)]
        self.back = power(pow(_FACTOR, -1, 1 << 64))

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[first]) * self.back[first]


def choose_chunks(
    words: np.ndarray, rolling: Rolling, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """First piece and end of the chunks that hashes choose.

    ``text`` numbers the texts that pieces are from.
    """
    before = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(before, before[:-1] + CHUNK_WORDS)
    window_ends = np.searchsorted(before, before[:-1] + LEAST_WORDS)
    starts = np.flatnonzero(window_ends <= np.searchsorted(text, text, side="right"))
    if not len(starts):
        return starts, starts
    hashes = rolling.of(np.arange(len(words)), np.minimum(ends, len(words)))
    last = np.searchsorted(ends, window_ends[starts], side="right") - 1
    chosen, open_ = starts.copy(), np.arange(len(starts))
    # A window has no more pieces than words.
    for step in range(1, LEAST_WORDS):
        open_ = open_[starts[open_] + step <= last[open_]]
        other = starts[open_] + step
        smaller = hashes[other] < hashes[chosen[open_]]
        chosen[open_[smaller]] = other[smaller]
    chosen = np.unique(chosen)
    return chosen, ends[chosen]


def short_line_pairs(
    pieces: list[bytes], words: np.ndarray, line: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First piece, middle and end of neighbouring lines too short for a passage.

    Lines without letters and digits don't count.
    """
    n = len(pieces)
    new_line = np.ones(n + 1, bool)
    new_line[1:-1] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    edges = np.flatnonzero(new_line)
    lettered = np.fromiter((_LETTER.search(p) is not None for p in pieces), np.int64, n)
    says = np.add.reduceat(lettered, edges[:-1]) > 0
    size = np.add.reduceat(words, edges[:-1])
    pair = np.flatnonzero(
        says[1:] & says[:-1]
        & (size[1:] + size[:-1] < LEAST_WORDS)
        & (text[edges[1:-1]] == text[edges[:-2]])
    )
    return edges[pair], edges[pair + 1], edges[pair + 2]


def _around(numbers: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.BinaryArray:
    """The numbers of each range, packed into bytes."""
    count = np.maximum(end - first, 0)
    ends = np.concatenate([[0], np.cumsum(count)]) * 4
    packed = spread(numbers, first, count).astype(np.int32)
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.binary(), len(first), buffers)


def find_chunks(pieces: list[bytes], line: np.ndarray, text: np.ndarray) -> dict[str, pa.Array]:
    """All chunks, and short pairs of lines, of some texts.

    ``line`` and ``text`` number the line and text that each piece is from.
    ``behind`` and ``ahead`` number the pieces around a chunk, the nearest first, as
    far as they hold ``LEAST_WORDS`` words.
    """
    n = len(pieces)
    words = np.fromiter((len(p.split()) for p in pieces), np.int64, n)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces), np.uint64, n)
    rolling = Rolling(hashes)
    chunks, ends = choose_chunks(words, rolling, text)
    pairs, middles, pair_ends = short_line_pairs(pieces, words, line, text)
    first, end = np.concatenate([chunks, pairs]), np.concatenate([ends, pair_ends])
    # Where the line ends within a pair is part of its hash.
    middle = np.concatenate([np.zeros(len(chunks), np.int64), middles - pairs])

    before = np.concatenate([[0], np.cumsum(words)])
    text_start, text_end = np.searchsorted(text, text[first]), np.searchsorted(text, text[first], side="right")
    back = np.searchsorted(before, before[first] - LEAST_WORDS, side="right") - 1
    back = np.where(middle > 0, first, np.maximum(back, text_start))
    onward = np.searchsorted(before, before[end] + LEAST_WORDS)
    onward = np.where(middle > 0, end, np.minimum(onward, text_end))
    numbers = (hashes >> np.uint64(33)).astype(np.int64) & ~_WORD_BITS | np.minimum(words, _WORD_BITS)
    return {
        "piece": pa.array(first),
        "pieces": pa.array(end - first),
        "key": pa.array((rolling.of(first, end) + middle.astype(np.uint64)).view(np.int64)),
        "words": pa.array(np.where(middle > 0, LEAST_WORDS, before[end] - before[first])),
        "behind": _around(numbers[::-1], n - first, n - back),
        "ahead": _around(numbers, end, onward),
    }


_CHUNKS = (
    "doc_id long, version long, piece long, pieces long, key long, words long, "
    "behind binary, ahead binary"
)


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``GROUP_BYTES`` of ``text``.

    Pieces take several times the memory of their text.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                yield batch.slice(start, end - start)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_groups(batches):
        pieces, lines, ends = [], [], [0]
        for text in batch["text"]:
            own, line = split_pieces(text.as_buffer().to_pybytes())
            pieces += own
            lines += line
            ends.append(len(pieces))
        if not pieces:
            continue
        owner = np.repeat(np.arange(batch.num_rows), np.diff(ends))
        found = find_chunks(pieces, np.array(lines), owner)
        first = found["piece"].to_numpy()
        row = owner[first]
        found["piece"] = pa.array(first - np.array(ends)[row])
        yield pa.RecordBatch.from_pydict(
            {c: batch[c].take(pa.array(row)) for c in ("doc_id", "version")} | found
        )


def _unpacked(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers in an array made by :func:`_around`, and where each row begins and ends."""
    _, ends, content = packed.buffers()
    ends = np.frombuffer(ends, np.int32, len(packed) + 1, packed.offset * 4) // 4
    size = int(ends[-1])
    numbers = np.frombuffer(content, np.int32, size) if size else np.zeros(0, np.int32)
    return numbers, ends[:-1], ends[1:]


def equal_neighbours(own: pa.BinaryArray, other: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """How many numbers at the beginning of each two rows are equal, and their words."""
    (a, a_first, a_end), (b, b_first, b_end) = _unpacked(own), _unpacked(other)
    both = np.minimum(a_end - a_first, b_end - b_first)
    count, words = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
    rows, step = np.flatnonzero(both > 0), 0
    while len(rows):
        number = a[a_first[rows] + step]
        same = number == b[b_first[rows] + step]
        rows = rows[same]
        count[rows] += 1
        words[rows] += number[same] & _WORD_BITS
        step += 1
        rows = rows[both[rows] > step]
    return count, words


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        back, words_behind = equal_neighbours(batch["behind"], batch["first_behind"])
        onward, words_ahead = equal_neighbours(batch["ahead"], batch["first_ahead"])
        long = batch["words"].to_numpy() + words_behind + words_ahead >= LEAST_WORDS
        columns = {c: batch[c] for c in ("doc_id", "version", "first_id", "first_version")} | {
            "piece": pa.array(batch["piece"].to_numpy() - back),
            "pieces": pa.array(batch["pieces"].to_numpy() + back + onward),
            "first_piece": pa.array(batch["first_piece"].to_numpy() - back),
        }
        yield pa.RecordBatch.from_pydict(columns).filter(pa.array(long))


def extended(later: DataFrame) -> DataFrame:
    """Chunks together with equal pieces around them, if they make a passage."""
    first = {"first_id": "doc_id", "first_version": "version"}
    first |= {f"first_{c}": c for c in ("piece", "behind", "ahead")}
    flat = later.select(
        "doc_id", "version", "piece", "pieces", "words", "behind", "ahead",
        *[F.col(f"first.{c}").alias(name) for name, c in first.items()],
    )
    return flat.mapInArrow(
        _extended,
        "doc_id long, version long, first_id long, first_version long, "
        "piece long, pieces long, first_piece long",
    ).select(
        "doc_id",
        "version",
        "piece",
        "pieces",
        F.struct(
            F.col("first_id").alias("doc_id"),
            F.col("first_version").alias("version"),
            F.col("first_piece").alias("piece"),
        ).alias("first"),
    )


_PIECES = (
    "doc_id long, version long, piece long, line long, "
    "first_id long, first_version long, first_piece long, content binary"
)
_ARROW_PIECES = pa.schema(
    [(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in _PIECES.split(", ")]
)


def _each_piece(runs: pa.ListArray) -> tuple[np.ndarray, ...]:
    """List and number of every piece in lists of runs, its run, and its place in that."""
    flat = runs.flatten()
    count = flat.field("pieces").to_numpy()
    run = np.repeat(np.arange(len(flat)), count)
    place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    return pc.list_parent_indices(runs).to_numpy()[run], flat.field("piece").to_numpy()[run] + place, run, place


def _piece_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of repeated runs, and those they are to be compared with."""
    for batch in text_groups(batches):
        pieces, lines, starts = [], [], []
        for text in batch["text"]:
            own, line = split_pieces(text.as_buffer().to_pybytes())
            starts.append(len(pieces))
            pieces += own
            lines += line
        pieces, lines, starts = pa.array(pieces, pa.binary()), pa.array(lines, pa.int64()), np.array(starts)
        for column in ("runs", "wanted"):
            row, number, run, place = _each_piece(batch[column])
            at, one = np.unique(starts[row] + number, return_index=True)
            first = [pa.nulls(len(at), pa.int64())] * 3
            if column == "runs":
                source = batch[column].flatten().field("first")
                ids = [source.field(c).take(pa.array(run[one])) for c in ("doc_id", "version")]
                first = [*ids, pa.array(source.field("piece").to_numpy()[run[one]] + place[one])]
            document = [batch[c].take(pa.array(row[one])) for c in ("doc_id", "version")]
            yield pa.RecordBatch.from_arrays(
                [*document, pa.array(number[one]), lines.take(pa.array(at)), *first, pieces.take(pa.array(at))],
                schema=_ARROW_PIECES,
            )


def without_pieces(text: bytes, gone: set[int]) -> bytes:
    """``text`` without the pieces numbered in ``gone``, and blank lines between them."""
    parts = _BETWEEN.split(text)
    left, blank, number, cut, new_line = [], [], 0, False, False
    for i in range(0, len(parts), 2):
        gap = parts[i - 1] if i else b""
        new_line |= gap == b"\n"
        if not parts[i].strip():
            # Space that ends a line stays or goes with the sentence before it.
            if gap == b"\n" or not i:
                blank.append(parts[i])
            elif not cut:
                left[-1] += gap + parts[i]
            continue
        was_cut, cut = cut, number in gone
        number += 1
        if not (was_cut and cut):
            left += blank
        blank = []
        if cut:
            continue
        if new_line or not left:
            left.append(parts[i])
        else:
            left[-1] += gap + parts[i]
        new_line = False
    return b"\n".join(left + blank)


def _without_pieces(texts: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(text, numbers):
        if numbers is None or text is None:
            return text
        return without_pieces(text.encode(), set(numbers)).decode()

    return pd.Series([cut(t, g) for t, g in zip(texts, gone)], dtype=object)


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id, version, piece, line`` of all pieces in passages that occurred before.

    ``version`` is the hash of the text, which tells rows with one id apart.
    """
    scratch = Scratch(docs.sparkSession, "chunks")
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("string"),
    )
    runs = scratch.keep(
        texts.where(F.col("text") != "").mapInArrow(_chunks, _CHUNKS), "runs"
    )
    # Written first, so that joins can deal a very common key to several tasks.
    often = scratch.keep(
        runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "often"
    )
    place = F.struct("doc_id", "version", "piece", "behind", "ahead")
    shared = scratch.keep(runs.join(often, "key"), "shared")
    scratch.drop("runs")
    first = scratch.keep(shared.groupBy("key").agg(F.min(place).alias("first")), "first")
    # The first occurrence stays whole, also where the next one begins within it.
    within = (
        (F.col("doc_id") == F.col("first.doc_id"))
        & (F.col("version") == F.col("first.version"))
        & (F.col("piece") < F.col("first.piece") + F.col("pieces"))
    )
    later = scratch.keep(extended(shared.join(first, "key").where(~within)), "later")
    scratch.drop("shared")
    scratch.drop("first")
    # A document's own runs are few enough for one row.
    asked = (
        later.groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("piece", "pieces", "first")).alias("runs"))
        .join(
            later.groupBy("first.doc_id", "first.version").agg(
                F.collect_set(F.struct("first.piece", "pieces")).alias("wanted")
            ),
            ["doc_id", "version"],
            "full",
        )
    )
    pieces = scratch.keep(
        texts.join(asked, ["doc_id", "version"]).mapInArrow(_piece_texts, _PIECES), "pieces"
    )
    originals = pieces.where("first_id is null").select(
        F.col("doc_id").alias("first_id"),
        F.col("version").alias("first_version"),
        F.col("piece").alias("first_piece"),
        "content",
    )
    # Equal copies are compared once, and only pieces that differ are looked up
    # again: those whose hashes collide, if any.
    compared = ["first_id", "first_version", "first_piece", "content"]
    copies = pieces.where("first_id is not null")
    different = scratch.keep(
        copies.select(compared).distinct().join(originals, compared, "left_anti"), "different"
    )
    return copies.join(different, compared, "left_anti").select("doc_id", "version", "piece", "line")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_lines``.

    A passage is a run of sentences with ``LEAST_WORDS`` words or more, or two or
    more lines with letters or digits, however short. ``removed_lines`` counts the lines
    that went or lost sentences. All rows and columns stay; a text that consists of
    repeated passages becomes empty. Null texts and rows without a ``doc_id``
    are left as they are. Repeated rows count as one document, and rows that
    share only the ``doc_id`` as several.
    """
    gone = (
        repeated_pieces(docs)
        .groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version"))
        .agg(F.collect_set("piece").alias("__gone"), F.size(F.collect_set("line")).alias("__lines"))
    )
    same = (docs["doc_id"] == F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__version"))
    shorter = F.pandas_udf(_without_pieces, StringType())
    joined = docs.join(gone, same, "left")
    return joined.select(
        *[
            F.when(F.col("__gone").isNull(), joined["text"])
            .otherwise(shorter("text", "__gone"))
            .alias("text")
            if c == "text"
            else joined[f"`{c}`"]
            for c in docs.columns
            if c != "removed_lines"
        ],
        F.coalesce("__lines", F.lit(0)).cast("long").alias("removed_lines"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the passages that occurred before."""
    return without_repeated_chunks(read_table(spark, folder, "documents")).select(
        "doc_id", "removed_lines", "text"
    )
