"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another, and each model also sees the
probabilities of the categories before it, so what they share is learned once.
For training, those probabilities are predicted by models that never saw the
document, as they are for new documents.  Features are the character 5-grams of
words, so inflected and compounded forms of an insult count too.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage

# Labelled documents used for training, at most; drawn by a hash of their id.
SAMPLE = 10_000
# Grams the models know: those most tied to a category, each in 5 documents.
FEATURES = 2048
LEAST_DOCUMENTS = 5
# Deviations from chance a gram needs; weaker ones only blur the model.
LEAST_TIE = 5.0
FOLDS = 4
GRAM = 5
# Words a task remembers the grams of before it starts afresh.
REMEMBERED = 1 << 19
WORDS = re.compile(r"[^\W_]+")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grams(word: str) -> list[str]:
    """The 5-grams of a word with its edges, or the whole of a short one."""
    edged = f" {word} "
    return [edged[i : i + GRAM] for i in range(max(1, len(edged) - GRAM + 1))]


def _logistic(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Rows:
    """A sparse 0/1 matrix: the features each document has."""

    row: np.ndarray
    column: np.ndarray
    size: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.size)

    def summed(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], FEATURES)


def fit_linear(rows: Rows, extra: np.ndarray, label: np.ndarray, use: np.ndarray, steps: int = 200) -> np.ndarray:
    """Logistic regression with a small L2 penalty on the documents of ``use``.

    ``extra`` holds dense columns.  Returns the weights of the features, the
    extra columns and the constant, found by accelerated gradient steps.
    """
    dense = np.column_stack([extra, np.ones(rows.size)])
    count = max(use.sum(), 1)
    # A step may change all of a document's features at once, so a weight's
    # curvature is at most a quarter of its documents' feature counts.
    width = (rows.times(np.ones(FEATURES)) + dense.shape[1]) * use
    curvature = np.concatenate([rows.summed(width), (dense**2).T @ width]) / (4 * count)
    scale = 1 / (curvature + 1e-4)
    weights = ahead = np.zeros(FEATURES + dense.shape[1])
    for step in range(steps):
        error = (_logistic(rows.times(ahead[:FEATURES]) + dense @ ahead[FEATURES:]) - label) * use
        slope = np.concatenate([rows.summed(error), dense.T @ error]) / count + 1e-4 * ahead
        moved = ahead - scale * slope
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    return weights


@dataclass
class ToxicityModel:
    """The fitted chain: known grams, and one weight vector per category."""

    categories: Sequence[str]
    features: dict[str, int]
    weights: list[np.ndarray]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def _word(self, word: str) -> tuple[int, ...]:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = self.known[word] = tuple({self.features[g] for g in grams(word) if g in self.features})
        return found

    def columns(self, text: str | None) -> set[int]:
        """The features a text has; letter case does not matter."""
        held: set[int] = set()
        for word in set(WORDS.findall((text or "").lower())):
            found = self.known.get(word)
            held.update(self._word(word) if found is None else found)
        return held

    def probabilities(self, text: str | None) -> list[float]:
        """One probability per category, in order."""
        held = self.columns(text)
        columns = np.fromiter(held, np.int64, len(held))
        earlier: list[float] = []
        for weights in self.weights:
            score = weights[columns].sum() + np.dot(weights[FEATURES:], [*earlier, 1.0])
            earlier.append(float(_logistic(score)))
        return earlier


def fit_chain(rows: Rows, labels: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """Weights per category, in the order of the columns of ``labels``.

    Each model but the first is trained on probabilities that other folds'
    models gave for the categories before it.
    """
    weights, earlier = [], np.empty((rows.size, 0))
    for label in labels.T:
        weights.append(fit_linear(rows, earlier, label, np.ones(rows.size, bool)))
        held_out = np.zeros(rows.size)
        for part in range(FOLDS if len(weights) < labels.shape[1] else 0):
            other = fit_linear(rows, earlier, label, fold != part)
            score = rows.times(other[:FEATURES]) + np.column_stack([earlier, np.ones(rows.size)]) @ other[FEATURES:]
            held_out[fold == part] = _logistic(score)[fold == part]
        earlier = np.column_stack([earlier, held_out])
    return weights


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], text: str = "text") -> ToxicityModel:
    """Fit the chain on up to ``SAMPLE`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows without all
    of them are ignored, a repeated id counts once.  Without labelled
    documents every probability is a half.
    """
    columns = [F.col(c).cast("int").alias(c) for c in categories]
    given = labels.select("doc_id", *columns).dropna().dropDuplicates(["doc_id"]).join(docs.select("doc_id"), "doc_id", "left_semi")
    drawn = given.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    # At most SAMPLE rows, so the texts stay where they are.
    sample = stage(docs.select("doc_id", text).join(F.broadcast(drawn), "doc_id"), "labelled")

    @F.arrow_udf("array<string>")
    def all_grams(texts: pa.Array) -> pa.Array:
        found = (set(WORDS.findall((t.as_py() or "").lower())) for t in texts)
        return pa.array([list({g for w in words for g in grams(w)}) for words in found], pa.list_(pa.string()))

    totals = sample.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in categories]).first()
    held = sample.select(F.explode(all_grams(text)).alias("gram"), *categories)
    counts = held.groupBy("gram").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])

    def tie(category: str) -> Column:
        """How far a gram's share of the category is from chance, in deviations."""
        inside, outside = max(totals[category], 1), max(totals["n"] - totals[category], 1)
        share = F.col("n") / (totals["n"] + 1)
        gap = F.abs(F.col(category) / inside - (F.col("n") - F.col(category)) / outside)
        return gap / F.sqrt(share * (1 - share) * (1 / inside + 1 / outside))

    ties = F.greatest(*[tie(c) for c in categories], F.lit(0.0))
    chosen = counts.where((F.col("n") >= LEAST_DOCUMENTS) & (ties > LEAST_TIE)).orderBy(ties.desc(), "gram").limit(FEATURES).select("gram").collect()
    model = ToxicityModel(list(categories), {row.gram: i for i, row in enumerate(chosen)}, [])

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(model.columns(t.as_py())) for t in texts], pa.list_(pa.int32()))

    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    table = sample.select(features(text).alias("columns"), fold, *categories).toArrow()
    columns = table.column("columns").combine_chunks()
    size = columns.value_lengths().to_numpy().astype(np.int64) if len(columns) else np.empty(0, np.int64)
    rows = Rows(np.repeat(np.arange(len(size)), size), columns.flatten().to_numpy().astype(np.int64), len(size))
    given = np.column_stack([table.column(c).to_numpy().astype(float) for c in categories])
    model.weights = fit_chain(rows, given, table.column("fold").to_numpy())
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``<category>_probability`` for each category; NULL counts as empty."""

    @F.arrow_udf("array<double>")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([model.probabilities(t.as_py()) for t in texts], pa.list_(pa.float64()))

    judged = docs.withColumn("_judged", judge(F.col(text)))
    named = {f"{c}_probability": F.col("_judged")[i] for i, c in enumerate(model.categories)}
    return judged.withColumns(named).drop("_judged")


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The chain for labels with ``quality`` and ``toxic``: junk, then toxic."""
    return train(docs, labels.withColumn("junk", 1 - F.col("quality")), ["junk", "toxic"])


def toxicity_report(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Every document's probabilities, and whether it counts as toxic."""
    judged = with_toxicity(docs.select("doc_id", "text"), train_on_labels(docs, labels)).drop("text")
    return judged.withColumn("toxic", F.col("toxic_probability") >= least)
