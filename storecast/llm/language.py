"""Language identification by known words first and character n-grams for the rest.

Each word of a text adds its log frequency in every language.  A word the model
doesn't hold backs off to its longest character n-grams that the model holds,
from ``LONGEST_GRAM`` letters down to one, and adds their mean log frequency.

Training counts words and n-grams with Spark.  ``training_rows`` bounds the
labelled rows it reads, and with them the size of a model, however large the corpus
is; all words and n-grams of these rows are kept.  Every language has an equal
share of the rows, so a rare one isn't lost.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text if there were no labelled rows; on equal scores the
language first in the alphabet is taken; whole texts are read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.text_columns import over_texts

UNKNOWN = "und"
TRAINING_ROWS = 4_000
LONGEST_GRAM = 5
SMOOTHING = 0.5
REMEMBERED_CHUNKS = 500_000
# Chunks with more letters are scored each time, so that text without spaces doesn't fill the memory.
LONGEST_REMEMBERED = 40
WORD = re.compile(r"[^\W\d_]+")
PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies: one row a word or n-gram, one column a language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on about ``training_rows`` rows of ``labelled``, or all if it has fewer.

    A language with fewer rows than its share gives all of them.  Rows are chosen by
    a hash of all their columns, so a rerun takes the same ones and copies of a text
    are chosen one by one.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(*labelled.columns).alias("at"))
    by_lang = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(by_lang)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    share = training_rows / len(languages)
    chosen = F.create_map(*(F.lit(x) for lang, n in by_lang.items() for x in (lang, min(1.0, share / n) * 1e9)))
    rows = rows.where(F.pmod("at", F.lit(1_000_000_000)) < chosen[F.col("lang")])
    words = (rows.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry"))
             .where("entry != ''").groupBy("lang", "entry").agg(F.count("*").alias("n")).checkpoint())
    spans = F.array(*[F.lit(n) for n in range(1, LONGEST_GRAM + 1)])
    grams = (words.select("lang", "n", F.concat(F.lit("^"), "entry", F.lit("$")).alias("word"))
             .select("lang", "n", "word", F.explode(spans).alias("size")).where("length(word) >= size")
             .select("lang", "n", F.explode(F.expr(
                 "transform(sequence(1, length(word) - size + 1), i -> substring(word, i, size))")).alias("entry"))
             .groupBy("lang", "entry").agg(F.sum("n").alias("n")))
    return LanguageModel(languages, *_log_frequencies(words, languages), *_log_frequencies(grams, languages))


def _log_frequencies(counts: DataFrame, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """All entries with their log frequency in each language."""
    table = counts.groupBy("entry").pivot("lang", languages).agg(F.sum("n")).na.fill(0)
    kept = table.toArrow()
    n = np.array([kept.column(i + 1).to_numpy() for i in range(len(languages))], float).reshape(len(languages), -1).T
    scores = np.log((n + SMOOTHING) / (n.sum(axis=0) + SMOOTHING * max(1, len(n))))
    return {entry: i for i, entry in enumerate(kept.column(0).to_pylist())}, scores


class Identifier:
    """Scores lists of texts under one model."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.concatenate([model.word_scores, model.gram_scores])
        self.rows = np.zeros((REMEMBERED_CHUNKS, len(model.languages)))
        self.known: dict[str, int] = {}
        self.used = 0

    def entries(self, word: str) -> list[int]:
        """Rows of ``scores`` whose mean is the score of one word."""
        if (row := self.model.words.get(word)) is not None:
            return [row]
        grams, spelt, after_words = self.model.grams, f"^{word}$", len(self.model.words)
        for size in range(min(LONGEST_GRAM, len(spelt)), 0, -1):
            found = [grams[g] for i in range(len(spelt) - size + 1) if (g := spelt[i:i + size]) in grams]
            if found:
                return [after_words + row for row in found]
        return []

    def learn(self, chunks: set[str]) -> None:
        """Give each chunk between white space a row with the sum of its words."""
        if self.used + len(chunks) > len(self.rows):
            self.known.clear()
            self.used = 0
            self.rows = np.zeros((max(REMEMBERED_CHUNKS, len(chunks)), self.rows.shape[1]))
        new = [*chunks.difference(self.known)]
        entries, sizes, owners = [], [], []
        for i, chunk in enumerate(new):
            for word in WORD.findall(chunk):
                found = self.entries(word)
                entries += found
                sizes.append(len(found))
                owners.append(i)
        sizes = np.array(sizes, np.int64)
        owner, share = np.repeat(np.array(owners, np.int64), sizes), np.repeat(1 / np.maximum(sizes, 1), sizes)
        scores, first = self.scores[np.array(entries, np.int64)], self.used
        for language in range(self.rows.shape[1]):
            self.rows[first:first + len(new), language] = np.bincount(owner, scores[:, language] * share, len(new))
        self.known.update(zip(new, range(first, first + len(new)), strict=True))
        self.used += len(new)

    def __call__(self, texts: list[str | None]) -> list[dict]:
        cut = [(t or "").lower().split() for t in texts]
        self.learn({c for chunks in cut for c in chunks})
        out = []
        for chunks in cut:
            if not self.model.languages or not any(any(map(str.isalpha, c)) for c in chunks):
                out.append({"lang": UNKNOWN, "score": 0.0})
                continue
            total = self.rows[list(map(self.known.__getitem__, chunks))].sum(axis=0)
            best = int(total.argmax())
            out.append({"lang": self.model.languages[best], "score": float(1 / np.exp(total - total[best]).sum())})
        for chunk in {c for chunks in cut for c in chunks if len(c) > LONGEST_REMEMBERED}:
            del self.known[chunk]
        return out


def identify(text: Column | str, model: LanguageModel) -> Column:
    """Language of a text column: a struct of ``lang`` and ``score``, its probability among the model's."""
    return over_texts(partial(Identifier, model), "struct<lang:string,score:double>", PREDICTION)(text)
