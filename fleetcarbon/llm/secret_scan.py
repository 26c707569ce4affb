"""Credentials found by keyword prefilter, anchored patterns and checksums.

One Aho-Corasick pass over the lower-case text finds keywords.  Only where one
occurs is a pattern tried, anchored at that place, on the text itself.  Token
formats with an embedded checksum count only if it holds.

Kinds, in the order used for spans that start at the same character:

* ``assign``: a value of 6 or more characters given to a password, secret,
  token or API key.
* ``access``: an access key id, ``AKIA`` and at least 16 more characters.
* ``hex``: 24 or more lower-case hexadecimal digits.  Its keywords are all
  runs of four such digits, since any long run contains one.
* ``checked``: a token of the form prefix, 30 characters, and the CRC-32 of
  these in six base-62 digits.
"""

from __future__ import annotations

import re
import string
from functools import cache
from itertools import product
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "checked")
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

_HEX_DIGITS = frozenset("0123456789abcdef")
_BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ASCII_LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}
_ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")


def checksum_digits(body: str) -> str:
    """The CRC-32 of ``body`` as six base-62 digits."""
    value, digits = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE_62[digit] + digits
    return digits


@cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for four in product(sorted(_HEX_DIGITS), repeat=4):
        found.add_word("".join(four), ("hex", 4))
    for kind, words in (("assign", ASSIGNED_NAMES), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def spans_of(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of each secret, by start.

    Secrets of one kind don't overlap.  A candidate that is too short or fails
    its checksum is dropped, and the search for its kind goes on behind it.
    """
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow in lower case
        lower = text.translate(_ASCII_LOWER)
    found = []
    behind = dict.fromkeys(KINDS, 0)

    def candidate(kind: str, start: int, end: int, valid: bool) -> None:
        behind[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    for last, (kind, length) in _keywords().iter(lower):
        start = last - length + 1
        if start < behind[kind]:
            continue
        if kind == "hex":
            if text[start] in _HEX_DIGITS:
                while start > behind["hex"] and text[start - 1] in _HEX_DIGITS:
                    start -= 1
                end = _HEX.match(text, start).end()
                candidate("hex", start, end, end - start >= 24)
        elif kind == "assign":
            if m := _ASSIGNED.match(text, start):
                candidate("assign", start, m.end(), len(m[1]) >= 6)
        elif kind == "access":
            if m := _ACCESS.match(text, start):
                candidate("access", start, m.end(), len(m[0]) >= 20)
        elif m := _CHECKED.match(text, start):
            candidate("checked", start, m.end(), checksum_digits(m[1]) == m[2])
    return sorted(found)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the column ``into``: an array of the spans (kind, start,
    end) found in each whole text, by start.  Positions count characters; the
    end is exclusive.  A null or empty text has no spans.  A column already
    named ``into`` is replaced.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans_of(t.as_py())] for t in texts]
        return pa.array(spans, pa.list_(_SPAN))

    return docs.withColumn(into, scan(text))
