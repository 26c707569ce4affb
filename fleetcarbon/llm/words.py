"""Words, lines and n-grams of Arrow text columns as numpy arrays.

A word is a run of characters other than space, tab and the line breaks
U+000A to U+000D.  All of these are single bytes in UTF-8, so words are found
on the encoded bytes of many texts at once, and a word is known afterwards by
a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = b" \t\n\v\f\r"
# Texts are taken in blocks of about this many bytes, which bounds the memory
# of a task to some dozens of times as much; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

IS_SPACE = np.isin(np.arange(256), list(SPACE_BYTES))
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class TextBlock:
    """The UTF-8 bytes of some successive texts; text i is
    ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self, is_space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order."""
        space = is_space[self.data]
        before, after = np.ones_like(space), np.ones_like(space)
        before[1:], after[:-1] = space[:-1], space[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        before[self.offsets[:-1][filled]] = True
        after[self.offsets[1:][filled] - 1] = True
        return np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1

    def lines(self, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line that holds one of the words which
        begin at ``starts`` in the texts ``rows``."""
        feeds = np.flatnonzero(self.data == 10)
        before = np.searchsorted(feeds, starts)
        first = np.flatnonzero(np.diff(before + rows, prepend=-1))
        before, rows = before[first], rows[first]
        edges = np.concatenate([[-1], feeds, [len(self.data)]])
        return (np.maximum(self.offsets[rows], edges[before] + 1), np.minimum(self.offsets[rows + 1], edges[before + 1]), rows)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes: equal spans, equal hashes."""
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[:-1], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's texts (null: empty) as blocks of at most ``block_bytes``
    bytes, or of one text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield TextBlock(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def ngrams(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``n`` successive words of one text, with the index of its
    first word.  ``words`` are word hashes, ``rows`` the text of each."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words) - n + 1
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = (total + words[i:i + size]) * np.uint64(_BASE)
    first = np.flatnonzero(rows[:size] == rows[n - 1:])
    return mix(total[first]), first
