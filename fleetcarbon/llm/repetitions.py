"""Periodic runs of words, found with a grammar built by recompression.

A run is a stretch of words that repeats with some period: words that far
apart are equal.  The sequence of words is compressed in alternating steps:
blocks of one symbol become one symbol, then pairs of neighbours do.  Equal
stretches are compressed alike except at their ends, so how far two places
agree, to the right or to the left, is read off the levels of this grammar: a
few symbols are compared on the way up, and a few on the way down.

A run of period q covers two successive multiples of q.  So for every q the
words at these grid points are compared, and where they agree, the run is
extended exactly in both directions.  A text of n words has about n * log(n)
grid points.

Many texts are searched at once, with a symbol of its own between any two.
Words are known by 64-bit hashes, symbols of the grammar by exact numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.words import TextBlock, text_blocks

MIN_RUN_WORDS = 12
# Grid points extended at once, which bounds the memory of a task.
BATCH = 1 << 16


@dataclass
class Level:
    """A level of the grammar: its symbols, the index above of the symbol that
    each belongs to, and for each symbol above where its own symbols start."""

    symbols: np.ndarray
    above: np.ndarray
    first: np.ndarray
    of_blocks: bool


def recompress(symbols: np.ndarray) -> list[Level]:
    """The grammar's levels from ``symbols`` up to, but without, a single symbol."""
    levels, of_blocks, sides = [], True, np.random.default_rng(5)
    while len(symbols) > 1:
        starts = np.ones(len(symbols), bool)
        if of_blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:  # a left symbol and a right one behind it are a pair
            left = sides.integers(0, 2, symbols.max() + 1).astype(bool)[symbols]
            starts[1:] = ~left[:-1] | left[1:]
        if not starts.all():
            first = np.append(np.flatnonzero(starts), len(symbols))
            heads, sizes = symbols[first[:-1]], np.diff(first)
            rest = sizes if of_blocks else np.where(sizes == 2, symbols[first[1:] - 1] + 1, 0)
            levels.append(Level(symbols, np.cumsum(starts) - 1, first, of_blocks))
            symbols = np.unique(heads * (rest.max() + 1) + rest, return_inverse=True)[1]
        of_blocks = not of_blocks
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols from ``a`` and from ``b`` on agree, to the right
    (``step`` 1) or to the left (-1).  The sequence must begin and end with
    symbols that occur once, and each a must be less than its b."""
    at = np.stack([a, b])
    differ = np.zeros(len(a), np.int64)  # the level on which the symbols at hand differ
    going = np.arange(len(a))
    for height, level in enumerate(levels):
        here = at[:, going]
        same = level.symbols[here[0]] == level.symbols[here[1]]
        differ[going[~same]] = height
        going, here = going[same], here[:, same]
        if not len(going):
            break
        above = level.above[here]
        left = level.first[above + 1] - here if step > 0 else here - level.first[above] + 1
        whole = (left == level.first[above + 1] - level.first[above]).all(axis=0)
        # Where one of the two lies inside a larger symbol, both leave theirs first.
        here = here + step * np.where(whole, 0, left.min(axis=0))
        unequal = ~whole & (left[0] != left[1])
        differ[going[unequal]] = height
        at[:, going] = np.where(unequal, here, level.above[here])
        going = going[~unequal]
    for height in range(int(differ.max(initial=0)), 0, -1):
        level = levels[height - 1]
        inside = np.flatnonzero(differ >= height)
        above = at[:, inside]
        here = level.first[above] if step > 0 else level.first[above + 1] - 1
        same = level.symbols[here[0]] == level.symbols[here[1]]
        shared = np.diff(level.first)[above].min(axis=0) if level.of_blocks else 1
        at[:, inside] = here + step * np.where(same, shared, 0)
    return (at[0] - a) * step


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once: it also repeats with multiples of its period, and is
    found from several grid points."""
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    return runs[:, new]


def find_runs(symbols: np.ndarray, max_period: int, min_length: int = MIN_RUN_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run of at least ``min_length``
    symbols and two periods, by start and period.  ``symbols`` are numbers that
    begin and end with ones that occur once."""
    levels, found, waiting, n_waiting = recompress(symbols), [np.zeros((3, 0), np.int64)], [], 0

    def extend() -> None:
        at, period = np.concatenate([np.zeros((2, 0), np.int64), *waiting], axis=1)
        for i in range(0, len(at), BATCH):
            a, q = at[i:i + BATCH], period[i:i + BATCH]
            right = common_extension(levels, a, a + q, 1)
            left = common_extension(levels, a - 1, a + q - 1, -1)
            runs = np.stack([a - left, left + right + q, q])
            found.append(_smallest_periods(runs[:, (left + right >= q) & (runs[1] >= min_length)]))
        waiting.clear()

    for q in range(1, max_period + 1):
        grid = symbols[q::q]
        at = np.flatnonzero(grid[1:] == grid[:-1])
        if len(at):
            waiting.append(np.stack([(at + 1) * q, np.full(len(at), q)]))
            n_waiting += len(at)
            if n_waiting >= BATCH:
                extend()
                n_waiting = 0
    extend()
    runs = _smallest_periods(np.concatenate(found, axis=1))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _search(block: TextBlock, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of a block's texts, the text of each run, the block's bytes without
    repeated words, and where each text starts in these."""
    starts, ends = block.words()
    rows = block.row_of(starts)
    n_words = np.bincount(rows, minlength=len(block))
    names = np.unique(block.span_hashes(starts, ends), return_inverse=True)[1]
    # Word k of text r stands at k + r + 1, behind the symbol that separates r.
    symbols = np.arange(len(starts) + len(block) + 1) + len(starts)
    symbols[np.arange(len(starts)) + rows + 1] = names
    runs = find_runs(symbols, int(n_words.max()) // 2, min_length)

    separators = np.cumsum(np.append(0, n_words + 1))
    run_rows = np.searchsorted(separators, runs[0], side="right") - 1
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, runs[0] + runs[2], 1)
    np.add.at(edges, runs[0] + runs[1], -1)
    kept = np.cumsum(edges)[np.arange(len(starts)) + rows + 1] == 0
    runs[0] -= separators[run_rows] + 1

    # Copy each kept word and, if another one follows, the white space behind it.
    starts, stops, rows = starts[kept], ends[kept], rows[kept]
    followed = np.append(rows[1:] == rows[:-1], False)[:len(rows)]
    data = block.data.copy()
    data[stops[followed]] = ord(" ")
    stops = stops + followed
    copied = np.zeros(len(data) + 1, np.int8)
    copied[starts] += 1
    copied[stops] -= 1
    sizes = np.bincount(rows, stops - starts, len(block)).astype(np.int64)
    return runs, run_rows, data[np.cumsum(copied[:-1], dtype=np.int8).astype(bool)], sizes


def collapse_repetitions(docs: DataFrame, text: str = "text", min_length: int = MIN_RUN_WORDS, into: str = "repetitions") -> DataFrame:
    """``docs`` with the column ``into``: the periodic runs of each whole text
    and the text without their repeated words.

    ``runs`` holds (start, length, period) in words, by start and period: every
    stretch of at least ``min_length`` words and two periods that no word beside
    it continues.  ``collapsed`` joins the remaining words by one blank; of each
    run, the words of the first period remain.  A null, empty or blank text has
    no runs and an empty ``collapsed``.  A column already named ``into`` is
    replaced.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            runs, rows, data, sizes = _search(block, min_length)
            offsets = np.searchsorted(rows, np.arange(len(block) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(r) for r in runs], fields=list(run_type)))
            ends = np.append(0, np.cumsum(sizes))
            collapsed = pa.Array.from_buffers(pa.large_string(), len(block), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            parts.append(pa.StructArray.from_arrays([lists, collapsed.cast(pa.string())], ["runs", "collapsed"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("runs", pa.list_(run_type)), ("collapsed", pa.string())]))

    return docs.withColumn(into, search(text))
