"""Finding credentials in texts: keywords first, patterns only where one occurs.

One pass of an Aho-Corasick automaton finds every keyword.  Patterns are tried
only from there, anchored to the keyword, and tokens that carry a checksum count
only if it is right.  Runs of hexadecimal digits have no keyword and are searched
directly.

Kinds, in the order used for spans with the same start:

* ``assign``: a keyword such as ``password`` in any letter case, ``:`` or ``=``,
  and a value of 12 or more characters;
* ``access``: ``AKIA`` and capitals or digits, 18 or more characters in all;
* ``hex``: 16 or more lower-case hexadecimal digits;
* ``github``, ``npm``: service tokens that end in the CRC-32 of their random part.

Within a kind, matches are the leftmost ones that don't overlap, and those too
short are dropped after that.  Positions are code points, the end exclusive.
Null and empty texts have no spans.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from storecast.llm.text_columns import over_texts

KINDS = ("assign", "access", "hex", "github", "npm")
# Keywords in lower case, with the kind of secret each may begin.
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
            "api_key": "assign", "apikey": "assign", "akia": "access",
            "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
VALUE = re.compile(r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED = re.compile(r"[a-z]+_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def checksum62(random_part: str) -> str:
    """CRC-32 of a token's random part in six base-62 digits."""
    left, digits = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        left, digit = divmod(left, 62)
        digits = BASE62[digit] + digits
    return digits


def _match(kind: str, text: str, start: int, keyword_end: int) -> tuple[int, bool] | None:
    """The end of the match at a keyword and whether it counts, or None."""
    if kind == "assign":
        return (m.end(), len(m[1]) >= 12) if (m := VALUE.match(text, keyword_end)) else None
    if kind == "access":
        return (m.end(), m.end() - start >= 18) if (m := ACCESS.match(text, start)) else None
    return (m.end(), checksum62(m[1]) == m[2]) if (m := CHECKED.match(text, start)) else None


def prepare_scan():
    """Build the automaton and return the function that scans lists of texts."""
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()

    def scan(text: str | None) -> list[dict]:
        if not text:
            return []
        # As bytes only A-Z change case, so positions stay.
        lower = text.lower() if text.isascii() else text.encode().lower().decode()
        found = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
        free_from: dict[str, int] = {}
        for last, (length, kind) in automaton.iter(lower):
            start = last + 1 - length
            if start >= free_from.get(kind, 0) and (m := _match(kind, text, start, last + 1)):
                free_from[kind] = m[0]
                if m[1]:
                    found.append((kind, start, m[0]))
        found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
        return [{"kind": k, "start": a, "end": b} for k, a, b in found]

    return lambda texts: [scan(t) for t in texts]


def secret_spans(text: Column | str) -> Column:
    """Secrets of a text column: array of (kind, start, end), by start, then kind."""
    return over_texts(prepare_scan, "array<struct<kind:string,start:int,end:int>>", pa.list_(SPAN))(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[kind]``; overlapping spans go as one."""
    start = F.lit(0).alias("done")
    state = F.struct(F.lit("").alias("out"), start)

    def step(acc: Column, span: Column) -> Column:
        before = F.substring(text, acc["done"] + 1, F.greatest(span["start"] - acc["done"], F.lit(0)))
        label = F.when(span["start"] >= acc["done"], F.concat(before, F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(acc["out"], label).alias("out"), F.greatest(acc["done"], span["end"]).alias("done"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, state, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["done"] + 1, F.length(text)))))
