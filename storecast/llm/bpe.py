"""Byte-pair encoding by speculation: propose tokens greedily, verify, repair the rest.

For every new word the longest vocabulary entries from the left are proposed as
its tokens.  A sequence is what exact merging gives if and only if every token
arises from merging its own string and no neighbouring pair would have merged
across its boundary, so all neighbouring pairs of a batch are checked at once
with array operations.  Only words with a failing pair are merged step by step.

The tokenizer file is the JSON of the ``tokenizers`` library for lower-casing
BPE with byte symbols, a word-end suffix and a split pattern.  Added tokens that
stand in a text are found as that library finds them.

Defined results: a null text has null ids (wrap it in ``coalesce`` to encode it
as empty); an empty text, or white space alone, has none.  Whole texts are
encoded, whatever their length.  Equal texts get equal ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from storecast.llm.text_columns import TEXTS_AT_ONCE, over_texts

# Words and chunks whose ids a Python worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 500_000
# Longer words are merged step by step at once.
LONGEST_PROPOSED = 100
# Private-use characters from here on stand for a word's last symbol.
LAST_SYMBOLS = 0xE000
NEVER = np.int64(1 << 40)
# Characters besides these take the tokenizer library's own normalizer and
# splitter.  These are unchanged by Unicode composition, have had one class in
# all Unicode versions, and white space among them is what str.split takes.
SETTLED = re.compile("[^\x00-\x1b\x20-\u017f\u2010-\u2027\u20ac]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in shown)
    table = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


class MergeTable:
    """The merges of a vocabulary as arrays, for checking many token pairs at once."""

    def __init__(self, vocab: dict[str, int], merges: list, joined=lambda a, b: a + b):
        self.no_token = max(vocab.values()) + 1
        size = self.no_token + 1
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self.made_at = np.full(size, -1, np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[joined(a, b)]) for a, b in merges], np.int64).reshape(-1, 3)
        ranks = np.arange(len(pairs))
        self.left[pairs[:, 2]], self.right[pairs[:, 2]], self.made_at[pairs[:, 2]] = pairs[:, 0], pairs[:, 1], ranks
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], ranks[order]
        # The check reads a token's history off its one merge, made after those of its parts.
        in_order = (len(np.unique(pairs[:, 2])) == len(pairs)
                    and bool((np.maximum(self.made_at[pairs[:, 0]], self.made_at[pairs[:, 1]]) < ranks).all()))
        self.arises = np.full(size, in_order)
        self.arises[self.no_token] = False
        if in_order:
            own = self.compatible(pairs[:, 0], pairs[:, 1], ends_joined=True)
            for (a, b, c), fine in zip(pairs.tolist(), own.tolist(), strict=True):
                self.arises[c] = fine and self.arises[a] and self.arises[b]

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or NEVER."""
        if not len(self.keys):
            return np.full(len(a), NEVER)
        wanted = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, ends_joined: bool = False) -> np.ndarray:
        """Whether merging the joined strings of a[i] and b[i] leaves just these two tokens.

        Goes back through the merges of both tokens, the latest first.  At each
        step the two parts at the boundary stand side by side until the earlier
        of their next merges; had they a merge of their own before that, it
        would have joined them.  ``ends_joined`` allows the last such merge.
        """
        fine = np.ones(len(a), bool)
        at, x, y = np.arange(len(a)), a.copy(), b.copy()
        x_until, y_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        if ends_joined:
            x_until = y_until = self.rank_of(a, b)
        while len(at):
            joins = self.rank_of(x, y)
            # Of equal merges the leftmost comes first.
            crossed = (joins < x_until) & (joins <= y_until)
            if ends_joined:
                crossed &= (x != a[at]) | (y != b[at])
            fine[at[crossed]] = False
            x_made, y_made = self.made_at[x], self.made_at[y]
            go_on = ~crossed & (np.maximum(x_made, y_made) >= 0)
            undo_y = y_made >= x_made
            x_until, x = np.where(undo_y, x_until, x_made), np.where(undo_y, x, self.right[x])
            y_until, y = np.where(undo_y, y_made, y_until), np.where(undo_y, self.left[y], y)
            at, x, y, x_until, y_until = (v[go_on] for v in (at, x, y, x_until, y_until))
        return fine


class WordEncoder:
    """Token ids of many words at once, under one tokenizer file's vocabulary.

    The ``tokenizers`` library looks up the longest entries for all words in one
    call, and merges those whose proposal fails in another.
    """

    def __init__(self, model: dict, library):
        from tokenizers.models import WordPiece

        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.table = MergeTable(vocab, model["merges"])
        # A word's last symbol is written apart from the others, so that only entries for a word's end take it.
        self.last = {c: chr(LAST_SYMBOLS + ord(c)) for c in byte_symbols()}
        last = {t: i for t, i in vocab.items() if t.endswith(end) and t != end}
        entries = vocab | {t[:-len(end) - 1] + self.last[t[-len(end) - 1]]: i for t, i in last.items()}
        nothing = chr(LAST_SYMBOLS)
        self.greedy = words_apart(WordPiece(entries | {nothing: self.table.no_token}, unk_token=nothing,
                                            max_input_chars_per_word=LONGEST_PROPOSED, continuing_subword_prefix=""))
        self.exact = words_apart(library.model)
        self.is_last = np.zeros(self.table.no_token + 1, bool)
        self.is_last[[*last.values(), self.table.no_token]] = True
        self.symbol_of = dict(enumerate(byte_symbols())) | {ord(" "): " "}

    def __call__(self, words: list[str]) -> Iterator[bytes]:
        """Each word's ids as little-endian 32-bit integers; no word is empty or has a space."""
        if not words:
            return iter(())
        spelt = " ".join(words).encode().decode("latin-1").translate(self.symbol_of).split(" ")
        flat, word_of = self.ids_of(self.greedy, [s[:-1] + self.last[s[-1]] for s in spelt])
        inside = np.flatnonzero(word_of[:-1] == word_of[1:])
        fine = np.ones(len(words), bool)
        fine[word_of[~self.table.arises[flat]]] = False
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        agree = self.table.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        fine[word_of[inside[~agree[which]]]] = False
        failed = np.flatnonzero(~fine)
        merged, merged_of = self.ids_of(self.exact, [spelt[i] for i in failed.tolist()])
        ids = np.concatenate([flat[fine[word_of]], merged])
        owner = np.concatenate([word_of[fine[word_of]], failed[merged_of]])
        found = ids[np.argsort(owner, kind="stable")].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return (found[start:end] for start, end in zip([0, *ends], ends, strict=False))

    def ids_of(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids one after another, and the position of each id's word."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int64)
        is_last = self.is_last[ids]
        return ids, np.cumsum(is_last) - is_last


def words_apart(model):
    """The library's tokenizer for words between spaces, under one of its models."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import WhitespaceSplit

    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = WhitespaceSplit()
    return tokenizer


class TextEncoder:
    """Ids of whole texts under one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.encode_words = WordEncoder(spec["model"], self.library)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in spec["added_tokens"]}
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.known: dict[str, bytes] = {}
        self.byte_of = {c: b for b, c in enumerate(byte_symbols())}

    def words_of(self, text: str) -> list[str]:
        """The words of a text without added tokens, as the library cuts and spells them."""
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, p)).decode() for p, _ in pieces]

    def learn(self, chunks: set[str], words: set[str]) -> None:
        """Make sure that ``known`` holds the ids of ``words`` and of ``chunks``, lower-case text between white space."""
        if len(self.known) + len(chunks) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        new = [*chunks.difference(self.known)]
        cut = [*map(self.split.findall, new)]
        missing = [*words.union(*cut).difference(self.known)]
        self.known.update(zip(missing, self.encode_words(missing), strict=True))
        self.known.update((c, b"".join(map(self.known.__getitem__, found)))
                          for c, found in zip(new, cut, strict=True) if len(found) != 1)

    def __call__(self, texts: list[str | None]) -> pa.Array:
        # A part is an added token's ids, words cut by the library, or chunks between white space.
        docs = []
        for text in texts:
            parts = []
            for p in () if text is None else self.at_added.split(text) if "<|" in text else (text,):
                if p in self.added:
                    parts.append(self.added[p])
                else:
                    parts.append(p.lower().split() if SETTLED.search(p) is None else tuple(self.words_of(p)))
            docs.append(parts)
        self.learn({c for parts in docs for p in parts if isinstance(p, list) for c in p},
                   {w for parts in docs for p in parts if isinstance(p, tuple) for w in p})
        ids = [b"".join([p if isinstance(p, bytes) else b"".join(map(self.known.__getitem__, p)) for p in parts])
               for parts in docs]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("<i4")
        return pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")),
            mask=pa.array([t is None for t in texts], pa.bool_()))


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it has learnt."""
    return TextEncoder(path)


def encode(text: Column | str, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column, under the tokenizer file at ``tokenizer``."""
    return over_texts(partial(worker_encoder, tokenizer), "array<int>", pa.list_(pa.int32()))(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """Text of a column of token ids: the tokens' own strings, joined by one space.

    That is how the tokenizer library decodes for a file that names no decoder.
    """
    @arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open(tokenizer, encoding="utf-8") as f:
            spec = json.load(f)
        token = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        table = pa.array([token.get(i, "") for i in range(max(token) + 1)])
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ends = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))
                tokens = pa.LargeListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int64()), table.take(part.flatten()), mask=part.is_null())
                yield pc.binary_join(tokens, " ").cast(pa.string())

    return run(ids)
