"""Benchmark passages inside documents, by a prefix-filtered join with exact verification.

A benchmark item is cut into windows of ``window`` consecutive words; a shorter
item is one window.  A document is searched for exact occurrences of windows.

The join works on shingles of up to ``SHINGLE`` words.  A document that contains
a window contains all of its shingles, so of each window's shingles, ordered by
how rare they are in the documents, a prefix of one is enough to find every
occurrence.  Documents emit only the positions of such shingles, with the words
around them.  Where a shingle meets a window, length and position say where the
window would lie in the document, and its words are compared there.

What tasks get beforehand is a bitmap of fixed size, however large the
benchmark; a fuller bitmap lets more positions through to the join, and the
result stays the same.

Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower
case.  Defined results: null and empty texts have no words and are clean; an item
without words has no windows; repeated items count each; repeated documents and
those without an id give a row each; an empty benchmark leaves all clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.text_columns import over_texts

WINDOW = 13
SHINGLE = 3
# Slots of the bitmap of shingles, and of the table of their counts.
SLOTS = 1 << 22
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bytes of joined texts whose words are hashed at a time.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[str]:
    """Words of one text, A-Z in lower case."""
    return WORD.findall((text or "").encode().lower().decode())


@lru_cache(1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and a fixed random value for each, the same for both cases of a letter."""
    inside = np.array([bool(WORD.match(chr(b).lower())) if b < 128 else True for b in range(256)])
    values = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return inside, values


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2 ** 64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start in ``data`` and 64-bit hash of every word, worked out for many bytes at once.

    A word's hash is a polynomial in its bytes: the difference of two prefix
    sums, moved back to the word's start.
    """
    inside, values = _byte_tables()
    raw = np.frombuffer(data, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(raw):
        end = min(len(raw), at + BLOCK)
        while end < len(raw) and inside[raw[end]] and inside[raw[end - 1]]:
            end += 1
        block = raw[at:end]
        word = np.concatenate([[False], inside[block], [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        first, after = edges[::2], edges[1::2]
        up, down = _powers(1 << max(10, len(block).bit_length()))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values[block] * up[:len(block)], dtype=np.uint64)])
        hashes.append((sums[after] - sums[first]) * down[first])
        starts.append(first + at)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, as signed integers."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out = (out ^ words[i:i + len(out)]) * np.uint64(BASE + 2 * size)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def slot(hashes: np.ndarray) -> np.ndarray:
    return hashes & (SLOTS - 1)


WINDOWS = "array<struct<words:array<string>,size:int,shingles:array<long>>>"
WINDOWS_TYPE = pa.list_(pa.struct([("words", pa.list_(pa.string())), ("size", pa.int32()), ("shingles", pa.list_(pa.int64()))]))


def cut_windows(text: str | None, window: int) -> list[dict]:
    """All windows of one item, each with the hashes of its shingles."""
    words = words_of(text)
    if not words:
        return []
    length, size = min(window, len(words)), min(SHINGLE, window, len(words))
    shingles = hash_shingles(hash_words(" ".join(words).encode())[1], size).tolist()
    return [{"words": words[i:i + length], "size": size, "shingles": shingles[i:i + length - size + 1]}
            for i in range(len(words) - length + 1)]


class ShingleSearch:
    """Finds the positions in texts whose shingle is in a bitmap."""

    def __init__(self, bitmap: np.ndarray, sizes: list[int], window: int):
        self.bitmap, self.sizes, self.window = bitmap, sizes, window

    def hits(self, texts: list[str | None]) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
        """The first word of each text among all words, and for each size the words hit and their hashes."""
        encoded = [(t or "").encode() for t in texts]
        starts, hashes = hash_words(b"\n".join(encoded))
        begins = np.cumsum([0] + [len(t) + 1 for t in encoded])
        first = np.searchsorted(starts, begins)

        def found():
            for size in self.sizes:
                shingles = hash_shingles(hashes, size)
                at = np.flatnonzero(self.bitmap[slot(shingles)])
                text = np.searchsorted(first, at, "right") - 1
                at = at[at + size <= first[text + 1]]  # not across two texts
                yield size, at, shingles[at]

        return first, found()

    def __call__(self, texts: list[str | None]) -> list[dict]:
        first, found = self.hits(texts)
        out = [{"n_words": n, "hits": []} for n in np.diff(first).tolist()]
        words: dict[int, list[str]] = {}
        for size, at, shingles in found:
            of = np.searchsorted(first, at, "right") - 1
            for i, position, shingle in zip(of.tolist(), (at - first[of]).tolist(), shingles.tolist(), strict=True):
                if i not in words:
                    words[i] = words_of(texts[i])
                begin = max(0, position - self.window + size)
                out[i]["hits"].append({"size": size, "shingle": shingle, "position": position, "begin": begin,
                                       "around": words[i][begin:position + self.window]})
        return out


HITS = "struct<n_words:long,hits:array<struct<size:int,shingle:long,position:int,begin:int,around:array<string>>>>"
HITS_TYPE = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([
    ("size", pa.int32()), ("shingle", pa.int64()), ("position", pa.int32()), ("begin", pa.int32()),
    ("around", pa.list_(pa.string()))])))])


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """The slots that hold a shingle; at most SLOTS small numbers reach the driver."""
    taken = shingles.select(F.col("shingle").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct().toArrow()
    bitmap = np.zeros(SLOTS, bool)
    bitmap[taken.column(0).to_numpy()] = True
    return bitmap


def count_slots(texts: DataFrame, search: ShingleSearch) -> DataFrame:
    """How often the shingles of each slot occur in all ``texts``: ``slot``, ``n``.

    A task sends at most one row a slot.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                for _, _, shingles in search.hits(batch.column(0).slice(start, 128).to_pylist())[1]:
                    np.add.at(total, slot(shingles), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    return texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def find_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Words of ``documents`` that stand in an occurrence of a window of ``benchmark``.

    Returns one row per document: its id, ``n_words``, ``n_hit`` (words inside
    occurrences, each once) and ``items`` (ids as strings, sorted, of the items
    whose windows occur).
    """
    cut = over_texts(lambda: lambda texts: [cut_windows(t, window) for t in texts], WINDOWS, WINDOWS_TYPE)
    windows = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.explode(cut(F.col(item_text_col))).alias("w"))
               .select("item", "w.*").checkpoint())
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    every = windows.select("words", "size", F.posexplode("shingles").alias("offset", "shingle"))
    counts = count_slots(documents.select(text_col), ShingleSearch(_bitmap(every), sizes, window))
    ranked = every.withColumn("slot", F.col("shingle").bitwiseAND(SLOTS - 1)).join(counts, "slot", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")
    prefixes = (ranked.groupBy("words", "size").agg(rarest)
                .select("words", "size", "rarest.shingle", "rarest.offset").checkpoint())

    search = partial(ShingleSearch, _bitmap(prefixes), sizes, window)
    found = over_texts(search, HITS, HITS_TYPE)
    searched = (documents.select(F.col(id_col).alias("id"), found(F.col(text_col)).alias("found"))
                .select(F.monotonically_increasing_id().alias("row"), "id", "found.*").checkpoint())
    begin = F.col("position") - F.col("offset")
    occurrences = (searched.select("row", "n_words", F.explode("hits").alias("hit")).select("row", "n_words", "hit.*")
                   .join(prefixes, ["size", "shingle"])
                   .withColumn("first", begin).withColumn("after", begin + F.size("words"))
                   .where("first >= begin and after <= n_words")
                   .where(F.slice("around", F.col("first") - F.col("begin") + 1, F.size("words")) == F.col("words"))
                   .select("row", "first", "after", "words").checkpoint())
    # Each occurrence adds the words that none before it has covered.
    covered = F.expr("coalesce(max(after) over (partition by row order by first, after"
                     " rows between unbounded preceding and 1 preceding), 0)")
    hit_words = (occurrences.select("row", "first", "after").distinct().withColumn("covered", covered)
                 .groupBy("row").agg(F.sum(F.greatest(F.col("after") - F.greatest("first", "covered"), F.lit(0))).alias("n_hit")))
    items = (occurrences.select("row", "words").distinct().join(windows.select("item", "words").distinct(), "words")
             .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (searched.drop("hits").join(hit_words.join(items, "row"), "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(n_words: Column, n_hit: Column, percent: int = 5) -> Column:
    """Whether benchmark passages make up at least ``percent`` of a document's words."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)
