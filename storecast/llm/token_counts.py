"""Token counts from a finite-state transducer instead of token lists.

A byte-pair vocabulary is compiled, as texts need it, into a deterministic
transducer over characters.  Each transition carries the change in the number of
tokens that the text read so far encodes to.  A state holds what later
characters can depend on: for every recent position from which a vocabulary
entry is still being spelt, the last token before it and the count there.

White space starts a token whatever precedes it, so the state map of a chunk
between spaces is constant: any state before it leads to the same state after
it, with the same count.  Such chunks are counted once and remembered, and the
maps of all chunks of a batch compose in one prefix sum, read at the texts'
ends.

The vocabulary file is a ``sentencepiece`` BPE model with byte fallback: a
character outside of it costs one token per byte.  Names of control symbols in a
text are ordinary text, as that library's default has it.

Defined results: a null text has a null count (wrap it in ``coalesce`` to count
it as empty); the empty text has no tokens; texts are counted whole.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from storecast.llm.merging import merge_symbols
from storecast.llm.text_columns import over_texts

# Limits of a task's memory: chunks whose count it remembers, and states of the
# transducer.  Beyond them it starts anew, with the same results.
REMEMBERED_CHUNKS = 400_000
REMEMBERED_STATES = 250_000
# Longer chunks are counted each time, so that text without spaces doesn't fill the memory.
LONGEST_REMEMBERED = 40
SPACE = "▁"


class CountingTransducer:
    """Counts tokens of a string character by character; states are built on first use."""

    def __init__(self, priority: dict[str, float]):
        """``priority``: vocabulary entries, those with the lowest value merge first."""
        self.priority = priority
        self.prefixes = {piece[:i] for piece in priority for i in range(1, len(piece))}
        self.agree: dict[tuple[str, str], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, int] = {(("", "", 0),): 0}
        self.contents: list[tuple] = [*self.states]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.agree.clear()

    def side_by_side(self, a: str, b: str) -> bool:
        """Whether the joined strings of tokens ``a`` and ``b`` encode to just these; ``a`` may be empty."""
        if (known := self.agree.get((a, b))) is None:
            known = self.agree[a, b] = merge_symbols(a + b, self.merged) == [x for x in (a, b) if x]
        return known

    def merged(self, x: str, y: str) -> tuple[float, str] | None:
        return None if (p := self.priority.get(x + y)) is None else (p, x + y)

    def move(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the change in the token count, worked out for the first time."""
        if char not in self.priority:  # merges with nothing
            found = (0, len(char.encode()))
        else:
            spelt = [(before + char, last, count) for before, last, count in self.contents[state]]
            # An entry that would merge with the token before it can't be the last token.
            ends = [x for x in spelt if x[0] in self.priority and not (x[1] and x[1] + x[0] in self.priority)]
            # Exactly one of the entries that end here is the last token.
            while len(ends) > 1 and not self.side_by_side(ends[0][1], ends[0][0]):
                ends.pop(0)
            token, _, count = ends[0]
            gained = count + 1
            content = (*((s, last, c - gained) for s, last, c in spelt if s in self.prefixes), ("", token, 0))
            if (target := self.states.get(content)) is None:
                target = self.states[content] = len(self.contents)
                self.contents.append(content)
                self.moves.append({})
            found = (target, gained)
        self.moves[state][char] = found
        return found

    def count(self, chunk: str) -> int:
        """Tokens of ``chunk``."""
        if len(self.contents) > REMEMBERED_STATES or len(self.agree) > REMEMBERED_STATES:
            self.clear()
        state = total = 0
        moves = self.moves
        for char in chunk:
            state, gained = moves[state].get(char) or self.move(state, char)
            total += gained
        return total


class TextCounter:
    """Token counts of lists of texts under one sentencepiece model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        usable = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        priority = {model.id_to_piece(i): -model.get_score(i) for i in usable}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in priority):
            raise ValueError("the vocabulary has entries that run over a space or a line break")
        self.transducer = CountingTransducer(priority)
        self.known: dict[str, int] = {}

    def chunks(self, text: str) -> list[str]:
        """Parts of the spelt text that no token runs across; line breaks become empty parts or none."""
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if "  " in text or text.startswith(" "):
            spelt = SPACE + text.replace(" ", SPACE)
            return re.findall(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+", spelt)
        return (SPACE + text.replace(" ", " " + SPACE)).replace("\n", " ").split(" ")

    def __call__(self, texts: list[str | None]) -> pa.Array:
        cut = [self.chunks(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        known, count = self.known, self.transducer.count
        for chunk in {c for chunks in cut for c in chunks}.difference(known):
            known[chunk] = count(chunk)
        ends = np.cumsum([len(c) for c in cut])
        so_far = np.concatenate([[0], np.cumsum(np.fromiter(
            (known[c] for chunks in cut for c in chunks), np.int64, int(ends[-1])))])
        for chunk in {c for chunks in cut for c in chunks if len(c) > LONGEST_REMEMBERED}:
            del known[chunk]
        totals = np.diff(so_far[ends], prepend=0) + [t.count("\n") if t else 0 for t in texts]
        return pa.array(totals, pa.int64(), mask=np.array([t is None for t in texts]))


def token_count(text: Column | str, model: str) -> Column:
    """Number of tokens (long) of a text column, under the sentencepiece model at ``model``."""
    return over_texts(partial(TextCounter, model), "long", pa.int64())(text)
