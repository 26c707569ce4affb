"""Personal data found by anchor expansion.

One Aho-Corasick pass over a text finds its anchors: at-signs, ``://``,
digits, plus signs before a digit, and the word IBAN.  From each anchor a
small parser for that kind expands to the full value and validates it.  Text
without anchors costs nothing more than the pass.

Kinds, in the order used for spans that start at the same character:

* ``email``: a mailbox at a dotted domain.
* ``ip``: four dotted numbers up to 255.
* ``card``: 14 to 19 digits, single spaces or hyphens allowed between them,
  that pass the Luhn check.
* ``phone``: a plus sign and 10 to 15 digits with the usual separators.
* ``iban``: an account number after the word IBAN whose check digits hold.
* ``login``: the user and password part of a URL.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "login")

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[0-9]+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"[ :#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_USER_INFO = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")


def luhn_valid(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(value: str) -> str:
    return "".join(c for c in value if c.isdigit())


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
        found.add_word(f"+{digit}", "plus")
    for word, anchor in (("@", "at"), ("://", "scheme"), ("IBAN", "iban"), ("Iban", "iban"), ("iban", "iban")):
        found.add_word(word, anchor)
    found.make_automaton()
    return found


def spans_of(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of each value, by start.

    Values of one kind don't overlap.  A candidate that fails its check is
    dropped, and the search for its kind goes on behind it.
    """
    found = []
    behind = dict.fromkeys(KINDS, 0)  # where the last candidate of a kind ended

    def candidate(kind: str, start: int, end: int, valid: bool) -> None:
        behind[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    for at, anchor in _anchors().iter(text or ""):
        if anchor == "digit":
            if at >= behind["ip"]:
                if m := _DOTTED.match(text, at):
                    candidate("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
                else:
                    behind["ip"] = _NUMBER.match(text, at).end()
            if at >= behind["card"] and (m := _DIGIT_GROUPS.match(text, at)):
                digits = _digits(m[0])
                candidate("card", at, m.end(), 14 <= len(digits) <= 19 and luhn_valid(digits))
        elif anchor == "plus":
            if m := _DIALLED.match(text, at - 1):
                candidate("phone", at - 1, m.end(), 10 <= len(_digits(m[0])) <= 15)
        elif anchor == "at":
            start = at
            while start > behind["email"] and text[start - 1] in _MAILBOX:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                candidate("email", start, m.end(), True)
        elif anchor == "scheme":
            if m := _USER_INFO.match(text, at + 1):
                candidate("login", at + 1, m.end(), True)
        elif at >= behind["iban"] and (m := _ACCOUNT.match(text, at + 1)):
            # Capital letters may follow the number: the longest valid head counts.
            ends = [e for e in range(m.end(1), m.start(1) + 14, -1) if text[e - 1] != " "]
            end = next((e for e in ends if iban_valid(text[m.start(1):e].replace(" ", ""))), None)
            candidate("iban", m.start(1), end or m.end(), end is not None)
    return sorted(found)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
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


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
