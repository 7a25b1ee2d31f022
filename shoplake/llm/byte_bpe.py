"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without regular expressions. Every character gets a
class, which already holds what follows it where that matters (the last white
space before a word, an apostrophe before ``s`` or ``re``). A small automaton
then decides at which characters a piece begins. Its steps are functions from
state to state, and joining functions is associative, so a whole batch of text
is scanned in columns: each row of the batch is reduced to one function, the
rows are joined by doubling, and a second pass from the known start states
marks the boundaries.

The pieces are those of the pattern that belongs to the rank files::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each piece is merged on its own, lowest rank first, and remembered.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.pieces import PieceTable, spread
from shoplake.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Characters scanned together; a longer text is scanned alone.
BATCH_CHARS = 500_000
#: Longest piece, in bytes, whose pairs are searched through for each merge.
SHORT_BYTES = 40
#: Characters of a row of the scan.
ROW_CHARS = 256

WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Character classes. SPACE and BREAK are the last white space before other
# text, a plain space or not; SHORT and LONG apostrophes start a contraction
# of two or three characters; END stands between texts.
LETTER, NUMBER, OTHER, SPACE, BREAK, BLANK, SHORT, LONG, END = range(9)
# States: what the piece that holds the last character can go on with.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """``step[state, class]`` and whether a piece begins there."""
    step = np.zeros((8, 9), np.uint8)
    begins = np.ones((8, 9), bool)
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        step[:, kind] = state
        begins[[state, AFTER_SPACE], kind] = False
    step[:, SPACE], step[:, BREAK], step[:, BLANK] = AFTER_SPACE, CLOSED, IN_BLANKS
    begins[IN_BLANKS, BLANK] = False
    # An apostrophe within other signs is one of them, not a contraction.
    for kind, state in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        step[:, kind] = state
        step[[IN_OTHER, AFTER_SPACE], kind] = IN_OTHER
        begins[[IN_OTHER, AFTER_SPACE], kind] = False
    step[ONE_MORE, LETTER], step[TWO_MORE, LETTER] = CLOSED, ONE_MORE
    begins[[ONE_MORE, TWO_MORE], LETTER] = False
    return step, begins


STEP, BEGINS = _automaton()


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point, by its Unicode category."""
    first = "".join(map(unicodedata.category, map(chr, range(0x110000))))[::2]
    major = np.frombuffer(first.encode(), np.uint8)
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[major == ord("L")] = LETTER
    classes[major == ord("N")] = NUMBER
    classes[[ord(c) for c in WHITE_SPACE]] = BREAK
    classes[ord(" ")] = SPACE
    return classes


def _classes_in_context(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    classes = character_classes()[points]
    classes[ends] = END
    blank = (classes == SPACE) | (classes == BREAK)
    followed = np.zeros(len(points), bool)
    followed[:-1] = ~blank[1:] & (classes[1:] != END)
    classes[blank & ~followed] = BLANK
    marks = np.flatnonzero((points == ord("'")) & (classes == OTHER))
    padded = np.concatenate([points, [0, 0]])
    after, then = padded[marks + 1], padded[marks + 2]
    classes[marks[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT
    for pair in ("re", "ve", "ll"):
        classes[marks[(after == ord(pair[0])) & (then == ord(pair[1]))]] = LONG
    return classes


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``points``; ``ends`` holds the signs between texts."""
    n = len(points)
    rows = -(-n // ROW_CHARS)
    table = np.full(rows * ROW_CHARS, END, np.uint8)
    table[:n] = _classes_in_context(points, ends)
    table = np.ascontiguousarray(table.reshape(rows, ROW_CHARS).T)
    flat, kinds = STEP.ravel(), STEP.shape[1]
    # Each row as one function: the state after it for every state before it.
    after = np.tile(np.arange(len(STEP), dtype=np.uint8), (rows, 1))
    for column in table:
        after = flat[after * np.uint8(kinds) + column[:, None]]
    # Join every row's function with all before it, doubling the reach.
    reach = 1
    while reach < rows:
        after[reach:] = np.take_along_axis(after[reach:], after[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[CLOSED], after[:-1, CLOSED]]).astype(np.uint8)
    begins, marks = np.empty(table.shape, bool), BEGINS.ravel()
    for k, column in enumerate(table):
        at = state * np.uint8(kinds) + column
        begins[k], state = marks[at], flat[at]
    return np.flatnonzero(begins.T.reshape(-1)[:n])


def split_texts(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The pieces of all ``texts`` in order, and how many each text has."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(points, ends)
    stops = np.append(starts[1:], len(points))
    real = np.isin(starts, ends, invert=True)
    starts, stops = starts[real], stops[real]
    pieces = list(map(joined.__getitem__, map(slice, starts.tolist(), stops.tolist())))
    return pieces, np.diff(np.searchsorted(starts, ends), prepend=0)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and a number per line."""
    lines = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: neighbours merge by lowest rank, the leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    return (_merge_short if len(piece) <= SHORT_BYTES else _merge_long)(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Search all pairs for each merge; quickest for words."""
    never = len(ranks) + 1
    cuts = list(range(len(piece) + 1))
    pairs = [ranks.get(piece[a : a + 2], never) for a in cuts[:-2]]
    while pairs and (lowest := min(pairs)) < never:
        i = pairs.index(lowest)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(piece[cuts[i] : cuts[i + 2]], never)
        if i:
            pairs[i - 1] = ranks.get(piece[cuts[i - 1] : cuts[i + 1]], never)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keep the pairs in a heap, so that a long run of letters takes no square time."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting = []

    def offer(a: int) -> None:
        if a >= 0 and end[a] < n:
            stop = end[end[a]]
            rank = ranks.get(piece[a:stop])
            if rank is not None:
                heapq.heappush(waiting, (rank, a, stop))

    for a in range(n - 1):
        offer(a)
    while waiting:
        _, a, stop = heapq.heappop(waiting)
        middle = end[a]
        # Out of date if either part has merged since.
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[a], end[middle] = stop, 0
        if stop < n:
            before[stop] = a
        offer(a)
        offer(before[a])
    ids, a = [], 0
    while a < n:
        ids.append(ranks[piece[a : end[a]]])
        a = end[a]
    return ids


class ByteBpe:
    """Encodes and decodes batches of texts with one rank file."""

    def __init__(self, rank_data: bytes) -> None:
        ranks = read_ranks(rank_data)
        self.table = PieceTable(
            lambda pieces: [merge_piece(p.encode("utf-8", "surrogatepass"), ranks) for p in pieces]
        )
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each text has."""
        pieces, per_text = split_texts(texts)
        ids, per_piece = self.table.ids(pieces)
        ends = np.concatenate([[0], np.cumsum(per_piece)])[np.cumsum(per_text)]
        return ids, np.diff(ends, prepend=0)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Bytes before each id, and at last all bytes."""
        return np.concatenate([[0], np.cumsum(self.lengths[ids])])

    def decode(self, ids: np.ndarray) -> bytes:
        return spread(self.bytes, self.firsts[ids], self.lengths[ids]).tobytes()


@functools.lru_cache(maxsize=1)
def _coder(rank_data: bytes) -> ByteBpe:
    """This worker's coder, kept from task to task."""
    return ByteBpe(rank_data)


def _text_groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts of a column in groups of about ``BATCH_CHARS``, with their place."""
    first, group, chars = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if group and chars + len(text) > BATCH_CHARS:
            yield first, group
            first, group, chars = i, [], 0
        group.append(text)
        chars += len(text)
    if group:
        yield first, group


def _encoded(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    coder = _coder(ranks.value)
    for batch in batches:
        for first, texts in _text_groups(batch["text"]):
            ids, counts = coder.encode(texts)
            ends = np.concatenate([[0], np.cumsum(counts)])
            ends_32 = pa.array(ends, pa.int32())
            starts = np.concatenate(
                [coder.offsets(ids[a:b])[:-1] for a, b in zip(ends[:-1], ends[1:])] or [ids]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, len(texts)),
                    pa.ListArray.from_arrays(ends_32, pa.array(ids.astype(np.int32))),
                    pa.ListArray.from_arrays(ends_32, pa.array(starts.astype(np.int32))),
                ],
                names=["doc_id", "ids", "byte_starts"],
            )


def _decoded(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    coder = _coder(ranks.value)
    for batch in batches:
        ids = batch["ids"]
        flat, ends = np.asarray(ids.values, np.int64), np.asarray(ids.offsets)
        content = [coder.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(content, pa.binary())], names=["doc_id", "content"]
        )


def _digests(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Per document the number of ids and digests of ids and decoded bytes."""
    for encoded in _encoded(batches, ranks):
        (decoded,) = _decoded(iter([encoded]), ranks)
        ids = encoded["ids"]
        flat, ends = np.asarray(ids.values).astype("<u4"), np.asarray(ids.offsets)
        sha256 = lambda data: hashlib.sha256(data).hexdigest()
        yield pa.RecordBatch.from_arrays(
            [
                encoded["doc_id"],
                pa.array(np.diff(ends), pa.int64()),
                pa.array([sha256(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]),
                pa.array([sha256(c.as_py()) for c in decoded["content"]]),
            ],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def _shared_ranks(spark: SparkSession, ranks_file: str | None):
    """The rank file's bytes for all executors; a vocabulary has a fixed size."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_texts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id, ids, byte_starts`` for every row of ``docs``.

    ``byte_starts`` says where in the UTF-8 text the bytes of each id begin.
    Null texts are empty and have no ids; repeated rows and null ``doc_id``
    stay; other columns are ignored. ``ranks_file`` defaults to the file
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    ranks = _shared_ranks(docs.sparkSession, ranks_file)
    return _texts(docs).mapInArrow(
        lambda b: _encoded(b, ranks), "doc_id long, ids array<int>, byte_starts array<int>"
    )


def decode_ids(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id, content``: the UTF-8 bytes that ``ids`` stand for."""
    ranks = _shared_ranks(encoded.sparkSession, ranks_file)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda b: _decoded(b, ranks), "doc_id long, content binary"
    )


def round_trip_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Digests of every text's ids and of the bytes they decode to."""
    ranks = _shared_ranks(docs.sparkSession, ranks_file)
    return _texts(docs).mapInArrow(
        lambda b: _digests(b, ranks),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all ``documents``."""
    return round_trip_digests(read_table(spark, folder, "documents"))
