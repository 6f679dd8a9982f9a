"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

A text's features are its words, its pairs of neighbouring words and its pairs of
words with one word between them, each present or not.  Every feature is hashed
to one of ``2**HASH_BITS`` places.  The weights are learnt with FTRL-proximal
(McMahan et al. 2013): each place has its own learning rate, which falls with the
gradients that the place has seen, and an L1 penalty keeps the weight of a place
at exactly 0 until enough texts speak for it.  Few weights remain, so a model is
small enough to send to every task whatever the size of the corpus.

Training takes a bounded sample: ``training_rows`` labels.  It is drawn from the
labels alone and sent to the documents, so no text is shuffled to find its label.
Features are hashed by all tasks; the updates follow one another in a single task,
as the method asks for, and that task holds the sample's features only.

Defined results: a text that is null or has no word gets the score of the bias
alone; null labels and labels without a document don't count; without any labelled
document every score is 0.5; equal texts get equal scores; whole texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.text_columns import over_texts

HASH_BITS = 22
TRAINING_ROWS = 20_000
PASSES = 2
# Settings of FTRL-proximal: learning rate, its offset, and the two penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 1.0
# Odd factors of the hashes: for the letters of a word, and to tell the kinds of word pairs apart.
STEP = 0x5851F42D4C957F2D
NEIGHBOUR, SKIPPED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@lru_cache(1)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)


@lru_cache(4)
def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, modulo 2**64."""
    return np.multiply.accumulate(np.array([1] + [base] * (size - 1), np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * NEIGHBOUR


def feature_places(text: str | None) -> np.ndarray:
    """Places of all features of one text, repeats included.

    Words are runs of letters in lower case.  A word's hash is a polynomial of its
    code points, read off a running sum over the text, so no word is cut out or
    remembered.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.diff(letter_table()[points].astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    size = 1 << max(16, len(points).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(points * powers(STEP, size)[:len(points)])])
    # Dividing by the power at its start makes a word's hash independent of where it stands.
    words = mix((sums[ends] - sums[starts]) * powers(pow(STEP, -1, 2 ** 64), size)[starts])
    pairs = [mix(words[:-gap] * factor + words[gap:]) for gap, factor in ((1, NEIGHBOUR), (2, SKIPPED))]
    return (np.concatenate([words, *pairs]) >> np.uint64(64 - HASH_BITS)).astype(np.int32)


class FollowTheLeader:
    """Weights under FTRL-proximal updates, one text at a time."""

    def __init__(self):
        size = 2 ** HASH_BITS + 1  # the last place is the bias, which has no L1 penalty
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, places: np.ndarray) -> np.ndarray:
        z = self.z[places]
        penalty = np.where(places == len(self.z) - 1, 0.0, L1)
        return -np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / ((BETA + np.sqrt(self.n[places])) / ALPHA + L2)

    def learn(self, places: np.ndarray, label: float) -> None:
        """Update the distinct ``places`` of one text."""
        w = self.weights(places)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[places]
        self.z[places] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / ALPHA * w
        self.n[places] = n + gradient ** 2


@dataclass(frozen=True)
class ToxicityModel:
    """The places with a weight other than 0, ascending, their weights, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bias = np.array([2 ** HASH_BITS], np.int32)
    texts = [(np.concatenate([places.values.to_numpy(), bias]), label)
             for batch in batches for places, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True)]
    model = FollowTheLeader()
    for _ in range(PASSES):
        for places, label in texts:
            model.learn(places, label)
    used = np.append(np.flatnonzero(np.abs(model.z[:-1]) > L1), bias)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(model.weights(used))], ["place", "weight"])


def _distinct_places(texts: list[str | None]) -> pa.Array:
    return pa.array([np.unique(feature_places(t)) for t in texts], pa.list_(pa.int32()))


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on about ``training_rows`` of the ``labels`` (0 or 1), or all if there are fewer.

    Labels are chosen and ordered by a hash of their id, so a rerun takes the same
    ones in the same order.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"), F.xxhash64(id_col).alias("at"))
    total = known.count()
    if total > training_rows:
        known = known.where(F.pmod("at", F.lit(1_000_000_000)) < int(1_000_000_000 * training_rows / total))
    hashed = over_texts(lambda: _distinct_places, "array<int>", pa.list_(pa.int32()))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(known), "id").select(hashed("text").alias("places"), "label", "at")
    fitted = (sample.repartition(1).sortWithinPartitions("at", "label").select("places", "label")
              .mapInArrow(_fit, "place int, weight double").toArrow())
    places, weights = (fitted.column(i).to_numpy() for i in (0, 1))
    if not len(places):
        return ToxicityModel(places, weights, 0.0)
    return ToxicityModel(places[:-1], weights[:-1], float(weights[-1]))


class Scorer:
    """Scores lists of texts under one model."""

    def __init__(self, model: ToxicityModel):
        self.bias = model.bias
        self.weights = np.zeros(2 ** HASH_BITS, np.float32)
        self.weights[model.places] = model.weights

    def __call__(self, texts: list[str | None]) -> pa.Array:
        margins = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            places = feature_places(text)
            found = np.unique(places[self.weights[places] != 0])
            margins[i] += self.weights[found].sum(dtype=np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -35, 35))))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability (double) that a text of the column is toxic."""
    return over_texts(partial(Scorer, model), "double", pa.float64())(text)
