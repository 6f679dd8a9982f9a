"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has a bit for each of the 64 bits of a shingle's hash, set if over
half of the text's shingles have it set.  Equal fingerprints are one class, so
copies never meet in pairs.  Two fingerprints that differ in at most d bits
differ in at most d of their 8 bytes: they share at least 8 - d bytes at equal
positions.  An inverted index finds the pairs that can: the bytes are dealt into
d + 2 groups, of which two stay whole in any such pair, and every two groups'
bytes are a posting key.  For each pair met under a key the shared positional
bytes are tallied, pairs under the guaranteed number are dropped, and the
remaining ones are verified by their bit distance.

A key that very many fingerprints share isn't joined in pairs.  There each
fingerprint is filed under all its values with d bits blanked; fingerprints
filed together differ in those bits at most.  Both ways find the same links.

Defined results: null and empty texts have fingerprint zero and are linked like
any other; every input row gives one row, repeated ones too; an empty table
gives an empty result.  Other columns of the input don't matter.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storecast.llm.components import connected_components
from storecast.llm.text_columns import over_texts

HASH_SEED = 42
# Fingerprints that may share a posting key and still be compared in pairs.
CROWDED = 1000
# Hashes whose bits are added up at a time.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    # Bytes have ASCII rules: only A-Z change case, and words end at space and \t to \r.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = list(accumulate(len(w) + 1 for w in words))
    starts, ends = [0, *after], after[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), BLOCK):
        hashes = [xxh64_intdigest(joined[a:b - 1], HASH_SEED)
                  for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK], strict=False)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash (long) of a text column over shingles of ``shingle_words`` words."""
    def prepare():
        one = partial(text_fingerprint, shingle_words=shingle_words)
        return lambda texts: [one(t) for t in texts]

    return over_texts(prepare, "long", pa.int64())(text)


def posting_masks(max_bits: int) -> list[int]:
    """For each posting key, the fingerprint bits it consists of, as a signed mask."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be from 0 to 6")
    groups = [sum(0xFF << 8 * byte for byte in range(g, 8, max_bits + 2)) for g in range(max_bits + 2)]
    return [_signed(a | b) for a, b in combinations(groups, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def find_links(fingerprints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``fp``) that connect all within ``max_bits``."""
    masks = F.array(*[F.lit(m) for m in posting_masks(max_bits)])
    postings = (fingerprints.select("fp", F.explode(masks).alias("mask"))
                .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key")))
    sizes = postings.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = postings.join(sizes, ["mask", "key"]).checkpoint()

    few = shared.where(F.col("size") <= crowded).drop("size")
    equal_bytes = " + ".join(f"int((shiftrightunsigned(a ^ b, {8 * i}) & 255) = 0)" for i in range(8))
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["mask", "key"])
             .where("a < b").where(f"{equal_bytes} >= {8 - max_bits}")
             .where(f"bit_count(a ^ b) <= {max_bits}").select("a", "b"))

    # At most 2 ** max_bits fingerprints are equal outside of max_bits blanked bits.
    blanks = F.array(*[F.lit(_signed((1 << 64) - 1 - sum(1 << i for i in bits)))
                       for bits in combinations(range(64), max_bits)])
    filed = (shared.where(F.col("size") > crowded).select("fp").distinct()
             .select("fp", F.explode(blanks).alias("blank"))
             .groupBy("blank", F.col("fp").bitwiseAND(F.col("blank")).alias("rest"))
             .agg(F.collect_set("fp").alias("members")).where(F.size("members") > 1)
             .select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b"))
    return pairs.union(filed).distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Group documents whose fingerprints link up at ``max_bits`` or fewer differing bits.

    Returns one row per document: its id, ``fp`` (long) and ``component_id``, the
    smallest id that a chain of links reaches, its own included.
    """
    prints = documents.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    components = connected_components(find_links(classes.select("fp"), max_bits, crowded))
    joined = classes.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(joined.join(firsts, "component").select("fp", "component_id"), "fp").select(
        id_col, "fp", "component_id")
