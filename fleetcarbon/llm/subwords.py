"""SentencePiece encoding and decoding for merge-type (BPE) models.

Such a model merges neighbouring characters and pieces, the pair with the best
score first, until no pair is a piece.  The same result is found here from left
to right, without a queue of merges:

* An Aho-Corasick automaton finds the longest piece that starts at a character.
* Pieces are laid one after another, the longest first.  Two neighbours are
  compatible if merging the characters of both gives exactly these two; a word
  whose neighbours are all compatible is encoded as merging would encode it.
* Where no piece fits, the last one is taken back and shortened.  The start of
  a word has a single encoding, so a position that led nowhere is marked in a
  bitfield and never tried again.  This keeps the work in proportion to the
  length, also for texts without spaces.

Short words that are new are encoded together, by the same test of neighbours:
every start of a word has one encoding, so only one of the pieces that may end it
is compatible with the last piece of what comes before.  Arrays hold that last
piece for all starts of all words, the shortest starts first.

Characters that the model doesn't know become one piece per UTF-8 byte.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # how pieces write a blank
# Results that a Python worker remembers.  Longer words are encoded each time,
# which bounds the memory.
CACHED_RESULTS = 1 << 19
CACHED_WORD_CHARS = 64
# Texts of about so many characters are cut into words at a time.
CHARS_AT_ONCE = 1 << 19
PAIR_SLOTS = (1 << 20) - 3  # a prime
NEVER = float("-inf")  # the score of what doesn't merge

_UNKNOWN = 0  # stands for a character that no piece contains

# Ways to cut a text into words, the finest first.  Where a cut is made depends on
# the two characters beside it only.
_LETTERS = "A-Za-z\N{LATIN CAPITAL LETTER A WITH GRAVE}-\N{LATIN SMALL LETTER T WITH CURL}"
_CUTS = [re.compile(pattern) for pattern in (
    f"{SPACE}*+(?:[{_LETTERS}]++|[^{SPACE}{_LETTERS}]++)|{SPACE}++", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")]


class _Remembered(dict):
    """Results of a function of one argument, forgotten when they are too many."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= CACHED_RESULTS:
            self.clear()
        result = self[key] = self._function(key)
        return result


class MergeEncoder:
    """Encodes texts with a merge-type model, given as the bytes of its file.

    The model must have a piece for every byte and no unused pieces.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        self._byte_ids = [i for i in ids if self.processor.is_byte(i)]
        if len(self._byte_ids) != 256 or any(self.processor.is_unused(i) for i in ids):
            raise ValueError("the model needs a piece for every byte and no unused pieces")
        special = (self.processor.is_byte, self.processor.is_control, self.processor.is_unknown)
        known = {self.processor.id_to_piece(i): i for i in ids if not any(is_kind(i) for is_kind in special)}
        self._scores = {piece: self.processor.get_score(i) for piece, i in known.items()}
        # A character may occur in pieces without being one.
        alone = sorted({c for piece in known for c in piece} - known.keys())
        self._texts = ["", *known, *alone]
        self._ids = [(), *((i,) for i in known.values()), *map(self._bytes_of, alone)]
        self._sizes = [1, *map(len, self._texts[1:])]
        self._longest_size = max(self._sizes)
        number = {text: n for n, text in enumerate(self._texts) if text}
        self._shorter = [next((number[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in number), None) for text in self._texts]
        self._automaton = ahocorasick.Automaton()
        for text, n in number.items():
            self._automaton.add_word(text, n)
        self._automaton.make_automaton()
        # Parts that no piece reaches across are encoded on their own.
        self._words = next(cut for cut in _CUTS if all(len(cut.findall(piece)) == 1 for piece in known))
        self._merges = _Remembered(self._merge_alone)
        self._compatible = _Remembered(self._merge_to_themselves)
        self._encoded: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        self._size_of = np.array([1, *(len(text.encode()) for text in self._texts[1:])], np.int32)
        self._id_of = np.array([ids[0] if len(ids) == 1 else -1 for ids in self._ids], np.int32)
        self._next_node, self._piece_at = self._byte_tree()
        self._pairs = np.zeros(PAIR_SLOTS, np.int64)  # twice the pair, plus 1 if compatible

    def _bytes_of(self, character: str) -> tuple[int, ...]:
        return tuple(self._byte_ids[b] for b in character.encode())

    def _byte_tree(self) -> tuple[np.ndarray, np.ndarray]:
        """The pieces as a tree of their bytes: the node that follows each node and
        byte (0: none), and the piece that ends at each node (0: none)."""
        nodes, ends = {}, {}
        for piece, text in enumerate(self._texts[1:], 1):
            node = 0
            for byte in text.encode():
                node = nodes.setdefault((node, byte), len(nodes) + 1)
            ends[node] = piece
        following, piece_at = np.zeros((len(nodes) + 1, 256), np.int32), np.zeros(len(nodes) + 1, np.int32)
        following[tuple(np.array(list(nodes)).T)] = list(nodes.values())
        piece_at[list(ends)] = list(ends.values())
        return following, piece_at

    def _merge_alone(self, piece: int) -> tuple[list[float], list[str], list[str]] | None:
        """How the characters of a piece merge: the scores of the merges in their
        order, and the first and the last part at each of them and at the end.
        None if they don't become that piece."""
        parts, scores, firsts, lasts = list(self._texts[piece]), [], [], []
        while True:
            firsts.append(parts[0])
            lasts.append(parts[-1])
            possible = [self._scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            scores.append(max(possible, default=NEVER))
            if scores[-1] == NEVER:
                return (scores, firsts, lasts) if len(parts) == 1 else None
            at = possible.index(scores[-1])  # the leftmost of equals
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _merge_to_themselves(self, pair: int) -> bool:
        """Do the characters of two pieces merge into just these pieces?  The pair
        is one number, first piece times the number of pieces plus second.  Next to
        an unknown character, or at the start, only the second piece counts."""
        first, second = divmod(pair, len(self._texts))
        if second == _UNKNOWN:
            return True
        if self._merges[second] is None or first == _UNKNOWN:
            return self._merges[second] is not None
        if self._merges[first] is None:
            return False
        (left, _, lasts), (right, firsts, _) = self._merges[first], self._merges[second]
        i = j = 0  # merges done within either piece
        while True:
            across = self._scores.get(lasts[i] + firsts[j], NEVER)
            if across > left[i] and across >= right[j]:
                return False
            if left[i] >= right[j]:
                if left[i] == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def _encode_alone(self, word: str) -> bytes:
        size, n_pieces = len(word), len(self._texts)
        sizes, shorter, compatible = self._sizes, self._shorter, self._compatible

        def longest_at(at: int) -> int | None:
            for end, piece in matches(word[at:at + reach]):
                return piece if end + 1 == sizes[piece] else _UNKNOWN
            return _UNKNOWN if at < size else None

        matches, reach = self._automaton.iter_long, self._longest_size
        failed, laid, at, last = bytearray(size // 8 + 1), [], 0, _UNKNOWN
        piece = longest_at(0)
        while at < size:
            if piece is None:  # nothing fits here: shorten the piece before
                failed[at >> 3] |= 1 << (at & 7)
                piece = laid.pop()
                at -= sizes[piece]
                piece = shorter[piece]
                last = laid[-1] if laid else _UNKNOWN
                continue
            end = at + sizes[piece]
            if compatible[last * n_pieces + piece] and not failed[end >> 3] >> (end & 7) & 1:
                laid.append(piece)
                at, last, piece = end, piece, longest_at(end)
            else:
                piece = shorter[piece]
        if _UNKNOWN not in laid:
            return np.fromiter(chain.from_iterable(map(self._ids.__getitem__, laid)), np.int32).tobytes()
        ids, at = [], 0
        for piece in laid:
            ids += self._ids[piece] if piece != _UNKNOWN else self._bytes_of(word[at])
            at += self._sizes[piece]
        return np.array(ids, np.int32).tobytes()

    def _are_compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Which pieces of ``first`` and ``second`` merge into just themselves?"""
        pairs = first.astype(np.int64) * len(self._texts) + second
        slots = pairs % PAIR_SLOTS
        found = self._pairs[slots]
        other = np.flatnonzero(found >> 1 != pairs)
        if other.size:
            asked, at = np.unique(pairs[other], return_inverse=True)
            answers = 2 * asked + np.fromiter(map(self._compatible.__getitem__, asked.tolist()), np.int64, asked.size)
            found[other] = answers[at]
            self._pairs[slots[other]] = found[other]
        return found & 1 == 1

    def _encode_together(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each of some short words."""
        words_in_bytes = [word.encode() for word in words]
        joined = np.frombuffer(b"\xff".join([*words_in_bytes, b""]), np.uint8)  # a byte that no text has
        sizes = np.fromiter(map(len, words_in_bytes), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        # All pieces in the words, found from all their bytes at once.
        befores, found, at, node = [], [], np.arange(len(joined)), np.zeros(len(joined), np.int32)
        start = at
        while at.size:
            node = self._next_node[node, joined[at]]
            go_on = np.flatnonzero(node)
            node, at, start = node[go_on], at[go_on] + 1, start[go_on]
            whole = np.flatnonzero(self._piece_at[node])
            befores.append(start[whole])
            found.append(self._piece_at[node[whole]])
        before, piece = np.concatenate([starts[:0], *befores]), np.concatenate([self._piece_at[:0], *found])
        end = before + self._size_of[piece]
        depth = (end - np.repeat(starts, sizes + 1)[before]).astype(np.int16)
        order = np.argsort(depth, kind="stable")
        end, piece, before = end[order], piece[order], before[order]
        last = np.full(len(joined) + 1, _UNKNOWN, np.int32)
        for low, high in pairwise([0, *np.cumsum(np.bincount(depth))]):
            fits = low + np.flatnonzero(self._are_compatible(last[before[low:high]], piece[low:high]))
            last[end[fits]] = piece[fits]

        laid, at, start = np.zeros(len(last), bool), ends, starts
        while at.size:
            laid[at] = True
            at = at - self._size_of[last[at]]
            within = at > start
            at, start = at[within], start[within]
        ids = self._id_of[last[laid]]
        bounds = np.concatenate([[0], np.cumsum(laid)[ends]])
        # Some characters take several ids.
        spelled = set(np.searchsorted(bounds, np.flatnonzero(ids < 0), "right") - 1)
        ids, bounds = ids.tobytes(), (bounds * ids.itemsize).tolist()
        for n, (low, high) in enumerate(pairwise(bounds)):
            yield self._encode_alone(words[n]) if n in spelled else ids[low:high]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of the pieces of each text, without begin and end marks."""
        words, ends, chars = [], [0], 0
        for text in chain(texts, [None]):
            if text is not None:
                words += self._words.findall(self.processor.normalize(text))
                ends.append(len(words))
                chars += len(text)
            if text is None or chars >= CHARS_AT_ONCE:
                ids = self._encode_words(words)
                yield from (np.frombuffer(b"".join(ids[low:high]), np.int32) for low, high in pairwise(ends))
                words, ends, chars = [], [0], 0

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self._encoded) >= CACHED_RESULTS // 2:  # forget what was not used since the last time
            self._earlier, self._encoded = self._encoded, {}
        ids = list(map(self._encoded.get, words))
        missing = [n for n, found in enumerate(ids) if found is None]
        new = {words[n] for n in missing}
        found = {word: self._earlier[word] for word in new & self._earlier.keys()}
        short = [word for word in new - found.keys() if len(word) <= CACHED_WORD_CHARS]
        found.update(zip(short, self._encode_together(short)))
        self._encoded.update(found)
        for n in missing:
            ids[n] = found[words[n]] if words[n] in found else self._encode_alone(words[n])
        return ids

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))


@cache
def _encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the column ``into``: the ids of the pieces of each whole
    text.  A null or empty text has none.  A column already named ``into`` is
    replaced."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        ids = list(encoder.encode_all(t.as_py() or "" for t in texts))
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))

    return docs.withColumn(into, encode(text))


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the column ``into``: the text that each array of ids stands
    for.  Null or no ids give an empty text; bytes that form no character become
    U+FFFD.  A column already named ``into`` is replaced."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        decoder = _encoder(model).processor
        return pa.array([decoder.decode(a.values.to_numpy().tolist()) if a.is_valid else "" for a in arrays], pa.string())

    return docs.withColumn(into, decode(ids))
