"""Token ids of a corpus as flat binary files that a trainer can map into memory.

Layout of a folder:

* ``part-*.bin``: the ids of consecutive documents, little-endian, each id an
  unsigned 16-bit integer if the vocabulary allows, else 32-bit;
* ``part-*.idx``: for each of the file's documents two little-endian signed
  64-bit integers: its id, and the offset in ids at which it ends in the file;
* ``manifest``: one row per pair of files, with ``base``, the number of ids in all
  files before it.

Documents are range-partitioned and sorted by id, so files follow one another in
ascending id order.  Bases are a prefix sum over the manifest, a row per file.

Defined results: a null or empty text has the end id only; repeated ids keep a
row each, in text order; documents without an id come first and are read back
without one; an empty table gives no files.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm.bpe import byte_symbols
from storecast.llm.part_files import new_part, one_file_per_task, open_folder, read_manifest, write_manifest

REMEMBERED_CHUNKS = 1_000_000
# Longer chunks are encoded each time, so that text without spaces doesn't fill the memory.
LONGEST_REMEMBERED = 40
# Stands for a missing id in the index files.
NO_ID = -2 ** 63
FLUSH_BYTES = 8_000_000
# ASCII, Latin-1 and Latin Extended-A letters and common punctuation: characters
# that every Unicode version classes alike, so chunks of them may be cut here.
SETTLED = re.compile("[^\\x00-\\x1b\\x20-\\x7e\\u00a1-\\u017f\\u2010-\\u2027\\u20ac]")
CHUNK = re.compile(r" ?[^ \n]+|\n")
BETWEEN = "\x1f"  # in no settled text
# The split of byte-level vocabularies, which their files name but don't hold.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class ChunkEncoder:
    """Ids of whole texts by the ``tokenizers`` library, with equal chunks encoded once.

    The byte-level split never joins a character to white space after it, nor
    to white space before it other than one space.  Texts whose white space is
    single spaces and line breaks are therefore cut there; others, and those
    with added tokens, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.added = re.compile("|".join(re.escape(t.content) for t in self.library.get_added_tokens_decoder().values())
                                or r"(?!)")
        self.symbol_of = dict(enumerate(byte_symbols())) | {ord(BETWEEN): BETWEEN}
        self.known: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Merge each word by the library's own model."""
        spelt = BETWEEN.join(words).encode().decode("latin-1").translate(self.symbol_of).split(BETWEEN)
        return (array("I", [t.id for t in found]).tobytes() for found in map(self.library.model.tokenize, spelt))

    def learn(self, chunks: set[str]) -> None:
        """Make sure that ``known`` holds the ids of ``chunks``; words that new ones share are merged once."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        new = [*chunks.difference(self.known)]
        words = [WORD.findall(c) for c in new]
        missing = [*{w for found in words for w in found}.difference(self.known)]
        self.known.update(zip(missing, self.encode_words(missing)))
        self.known.update((c, b"".join(map(self.known.__getitem__, found)))
                          for c, found in zip(new, words, strict=True) if len(found) > 1)

    def __call__(self, texts: list[str]) -> list[bytes]:
        simple = [not (SETTLED.search(t) or self.added.search(t) or "  " in t or "\n\n" in t or " \n" in t or "\t" in t
                       or "\r" in t or "\v" in t or "\f" in t or t.endswith((" ", "\n"))) for t in texts]
        whole = iter(self.encode_whole([t for t, s in zip(texts, simple, strict=True) if not s]))
        cut = [CHUNK.findall(t) if s else None for t, s in zip(texts, simple, strict=True)]
        self.learn({c for chunks in cut if chunks for c in chunks})
        found = [next(whole) if chunks is None else b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]
        for chunk in {c for chunks in cut if chunks for c in chunks if len(c) > LONGEST_REMEMBERED}:
            del self.known[chunk]
        return found


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it has learnt."""
    return ChunkEncoder(path)


def largest_id(tokenizer: str) -> int:
    """The largest id that a tokenizer file can give, added tokens included."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).values(), default=0)


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode ``documents`` in id order into ``folder``; returns the manifest.

    ``end_id`` follows each document.  The largest id of the vocabulary decides the
    integers' width.
    """
    dtype = "<u2" if max(end_id, largest_id(tokenizer)) < 1 << 16 else "<u4"
    rows = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(tokenizer)
        fs, path = open_folder(folder)
        end = np.array([end_id], dtype).tobytes()
        out, name, ids, ends, total = None, None, [], [], 0
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, 128):
                    part = batch.slice(start, 128)
                    if out is None:
                        name = new_part(fs, path, TaskContext.get().partitionId(), "")
                        out = fs.open_output_stream(f"{path}/{name}.bin")
                    ids += part.column("id").to_pylist()
                    for found in encode(part.column("text").to_pylist()):
                        out.write(np.frombuffer(found, "<u4").astype(dtype).tobytes() + end)
                        total += len(found) // 4 + 1
                        ends.append(total)
        finally:
            if out is not None:
                out.close()
        if out is not None:
            with fs.open_output_stream(f"{path}/{name}.idx") as index:
                index.write(np.array([ids, ends], "<i8").T.tobytes())
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name], "dtype": [dtype],
                "documents": pa.array([len(ids)], pa.int64()), "tokens": pa.array([total], pa.int64())})

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return write_manifest(ordered.mapInArrow(
        write_part, "part int, file string, dtype string, documents long, tokens long"), folder)


def with_bases(manifest: DataFrame) -> DataFrame:
    """Add ``base``, the ids in all files before each one.  The manifest has one row per file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def open_ids(fs: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's ids: mapped into memory from a mounted folder, read from any other store."""
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files in ``folder``.

    ``start`` is the number of ids of all documents before it; ``tokens`` holds
    its ids, the end id included, as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary())])

    def read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        for name, dtype, base in (row.values() for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{name}.idx") as f:
                index = np.frombuffer(f.read(), "<i8").reshape(-1, 2)
            tokens = open_ids(fs, f"{path}/{name}.bin", dtype)
            rows, held, start = [], 0, 0
            for doc_id, end in index.tolist():
                found = tokens[start:end].astype("<u4").tobytes()
                rows.append((None if doc_id == NO_ID else doc_id, base + start, end - start, found))
                held, start = held + len(found) + 100, end
                if held > FLUSH_BYTES or end == index[-1, 1]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                    rows, held = [], 0

    files = one_file_per_task(with_bases(read_manifest(spark, folder)).select("file", "dtype", "base"))
    return files.mapInArrow(read_part, "id long, start long, n_tokens long, tokens binary")
