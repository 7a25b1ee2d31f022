"""Toxicity by a chain of linear text classifiers.

Labels are predicted one after another. Each model sees the text's terms and
the probabilities of all earlier labels. For training, those probabilities come
from models that have not seen the document (out-of-fold predictions), so later
models learn how far earlier ones can be trusted on new texts.

Terms are the words of a text and their beginnings, which catches inflected and
compounded forms. The models are fitted on the Spark driver over about
``SAMPLE_DOCS`` labelled documents, picked by a hash of their ids. Of those the driver
gets the numbers of their common terms only, never a text; every document is then
scored by the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.scratch import Scratch
from shoplake.sources.tables import read_table

#: The chain, in order of prediction. The last label decides.
CHAIN = ("quality", "toxic")
#: Labelled documents that models are fitted on, about.
SAMPLE_DOCS = 8_000
#: Terms that a model may weigh, and documents that a term must occur in.
MOST_TERMS = 1500
LEAST_DOCS = 3
#: Terms that models choose from, the most frequent ones, and letters of a term.
SAMPLE_TERMS = 50_000
LONGEST_TERM = 100
FOLDS = 3
NEWTON_STEPS = 6
PENALTY = 1.0
#: Leading letters that count as a term of their own.
PREFIXES = (4,)

WORD = re.compile(r"[^\W\d_]+")


def text_terms(text: str | None) -> set[str]:
    """Lower-cased words of a text, and the first few letters of each."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] for w in words} for n in PREFIXES))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class TermTable:
    """Which of the terms each document of a sample has, by the terms' numbers."""

    def __init__(self, terms: list[str], found: pa.ListArray) -> None:
        self.terms = terms
        self.columns = found.flatten().to_numpy().astype(np.int64)
        self.rows = pc.list_parent_indices(found).to_numpy().astype(np.int64)


@dataclass
class LinearModel:
    """Logistic regression on the presence of terms and on earlier labels."""

    weights: dict[str, float]
    earlier: np.ndarray
    bias: float

    def score(self, terms: set[str], before: list[float]) -> float:
        total = self.bias + sum(map(self.weights.get, self.weights.keys() & terms))
        total += sum(w * x for w, x in zip(self.earlier, before))
        return 1 / (1 + math.exp(-min(max(total, -30.0), 30.0)))


def _conjugate_gradient(product, target: np.ndarray) -> np.ndarray:
    """About the ``x`` for which ``product(x)`` is ``target``."""
    x = np.zeros_like(target)
    rest, along = target.copy(), target.copy()
    square = first = rest @ rest
    for _ in range(25):
        if square <= 1e-6 * first or not square:
            break
        bent = product(along)
        pace = square / (along @ bent)
        x += pace * along
        rest -= pace * bent
        square, before = rest @ rest, square
        along = rest + square / before * along
    return x


def fit_linear(
    table: TermTable, before: np.ndarray, labels: np.ndarray, part: np.ndarray
) -> tuple[LinearModel, np.ndarray]:
    """Fit one model to the documents ``part``; also give its chances for all.

    Labels of a single value give a constant model.
    """
    size, wide = len(table.terms), before.shape[1]
    inside = np.zeros(len(labels), bool)
    inside[part] = True
    share = labels[part].mean() if len(part) else 0.0
    if share in (0.0, 1.0):
        bias = 9.0 if share else -9.0
        return LinearModel({}, np.zeros(wide), bias), np.full(len(labels), _sigmoid(np.float64(bias)))
    here = inside[table.rows]
    rows, columns = table.rows[here], table.columns[here]
    # Standard deviations between a term's positive documents and chance.
    seen = np.bincount(columns, minlength=size)
    positive = np.bincount(columns, labels[rows], size)
    surprise = np.abs(positive - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    surprise[seen < LEAST_DOCS] = 0
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:MOST_TERMS])
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    used = place[table.columns] >= 0
    all_rows, all_columns, size = table.rows[used], place[table.columns[used]], len(chosen)

    def lines(w: np.ndarray) -> np.ndarray:
        return np.bincount(all_rows, w[all_columns], len(labels)) + before @ w[size:-1] + w[-1]

    def sums(v: np.ndarray) -> np.ndarray:
        v = np.where(inside, v, 0.0)
        return np.concatenate(
            [np.bincount(all_columns, v[all_rows], size), v @ before, [v.sum()]]
        )

    ridge = np.append(np.full(size + wide, PENALTY), 1e-6)
    weights = np.zeros(size + wide + 1)
    weights[-1] = np.log(share / (1 - share))
    for _ in range(NEWTON_STEPS):
        chance = _sigmoid(lines(weights))
        curve = chance * (1 - chance)
        slope = sums(chance - labels) + ridge * weights
        weights = weights - _conjugate_gradient(
            lambda d: sums(curve * lines(d)) + ridge * d, slope
        )
    kept = {table.terms[t]: float(w) for t, w in zip(chosen, weights) if abs(w) > 1e-3}
    model = LinearModel(kept, weights[size:-1], float(weights[-1]))
    return model, _sigmoid(lines(weights))


class Chain:
    """Models for several labels, each fed with the probabilities of those before."""

    def __init__(self, models: list[LinearModel], threshold: float) -> None:
        self.models, self.threshold = models, threshold

    def probabilities(self, text: str | None) -> list[float]:
        terms, found = text_terms(text), []
        for model in self.models:
            found.append(model.score(terms, found))
        return found


def _best_threshold(chances: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the best F1 on predictions for unseen documents."""
    order = np.argsort(-chances, kind="stable")
    hits = np.cumsum(labels[order])
    if not len(hits) or not hits[-1]:
        return 0.5
    best = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])))
    after = chances[order[min(best + 1, len(order) - 1)]]
    return float((chances[order[best]] + after) / 2)


def fit_chain(table: TermTable, labels: np.ndarray, *, folds: int = FOLDS) -> Chain:
    """Fit one model per column of ``labels`` (0, 1, or -1 where unknown)."""
    before, models, threshold = np.zeros((len(labels), 0)), [], 0.5
    fold = np.arange(len(labels)) % folds
    for column in labels.T:
        known = column >= 0
        models.append(fit_linear(table, before, column, np.flatnonzero(known))[0])
        chances = np.zeros(len(labels))
        for k in range(folds):
            _, found = fit_linear(table, before, column, np.flatnonzero(known & (fold != k)))
            chances[fold == k] = found[fold == k]
        threshold = _best_threshold(chances[known], column[known])
        before = np.column_stack([before, chances])
    return Chain(models, threshold)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [
            [t for t in text_terms(text.as_py()) if len(t) <= LONGEST_TERM] for text in batch["text"]
        ]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, kept), pa.array(terms, pa.list_(pa.string()))], names=[*kept, "terms"]
        )


def _numbered(batches: Iterator[pa.RecordBatch], terms) -> Iterator[pa.RecordBatch]:
    """Terms replaced by their places among the common ones, in order."""
    place = {term: i for i, term in enumerate(terms.value)}
    for batch in batches:
        found = [sorted(place[t] for t in place.keys() & set(row.as_py())) for row in batch["terms"]]
        yield batch.drop_columns(["terms"]).append_column("terms", pa.array(found, pa.list_(pa.int32())))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    *,
    chain: Sequence[str] = CHAIN,
    sample_docs: int = SAMPLE_DOCS,
) -> Chain:
    """Fit the chain on a sample of the labelled documents.

    Documents are picked by a hash of ``doc_id``, about ``sample_docs`` of them,
    or all if there are fewer. Labels other than 0 and 1 count as unknown.
    """
    marked = labels.where("doc_id is not null").select(
        F.col("doc_id").alias("__id"),
        *[F.when(F.col(c).isin(0, 1), F.col(c)).otherwise(-1).alias(f"__{c}") for c in chain],
    )
    share = sample_docs / max(marked.count(), 1)
    drawn = F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000)
    scratch = Scratch(docs.sparkSession, "toxicity")
    known = ", ".join(f"label_{i} int" for i in range(len(chain)))
    sample = scratch.keep(
        docs.join(marked.where(drawn), F.col("doc_id") == F.col("__id"))
        .select(
            F.col("doc_id").cast("string").alias("id"),
            F.xxhash64("text").alias("version"),
            *[F.col(f"__{c}").cast("int").alias(f"label_{i}") for i, c in enumerate(chain)],
            F.col("text").cast("string"),
        )
        .mapInArrow(_terms, f"id string, version long, {known}, terms array<string>"),
        "sample",
    )
    common = (
        sample.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= LEAST_DOCS)
        .orderBy(F.desc("n"), "term")
        .limit(SAMPLE_TERMS)
    )
    terms = sorted(r.term for r in common.select("term").collect())
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    rows = (
        sample.mapInArrow(lambda b: _numbered(b, shared), f"id string, version long, {known}, terms array<int>")
        .toArrow()
        .sort_by([("id", "ascending"), ("version", "ascending")])
        .combine_chunks()
    )
    scratch.drop("sample")
    found = pa.concat_arrays(rows["terms"].chunks or [pa.array([], pa.list_(pa.int32()))])
    labelled = [rows[f"label_{i}"].to_numpy() for i in range(len(chain))]
    return fit_chain(TermTable(terms, found), np.column_stack(labelled).astype(np.int64))


def _scored(batches: Iterator[pa.RecordBatch], chain):
    model = chain.value
    for batch in batches:
        chances = [model.probabilities(t.as_py()) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(chances, pa.list_(pa.float64())),
                pa.array([c[-1] >= model.threshold for c in chances], pa.bool_()),
            ],
            names=["doc_id", "chances", "rejected"],
        )


def toxic_texts(docs: DataFrame, labels: DataFrame, *, chain: Sequence[str] = CHAIN) -> DataFrame:
    """``doc_id``, a probability per label of the chain, and ``rejected``.

    One row per row of ``docs``. Null and empty texts are judged by the models'
    base rates. Without any labelled document nothing is rejected. Other
    columns are ignored.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(train_chain(docs, labels, chain=chain))
    scored = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda b: _scored(b, fitted),
        f"doc_id {dict(docs.dtypes)['doc_id']}, chances array<double>, rejected boolean",
    )
    return scored.select(
        "doc_id", *[F.col("chances")[i].alias(f"p_{c}") for i, c in enumerate(chain)], "rejected"
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the chain rejects; rows without an id stay."""
    rejected = toxic_texts(docs, labels).where("rejected").select(
        F.col("doc_id").alias("__rejected_id")
    )
    return docs.join(rejected, F.col("doc_id") == F.col("__rejected_id"), "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels``."""
    return toxic_texts(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
