"""Benchmark items that leaked into a corpus, found by BM25 and verified.

The test items are the inverted index; every passage of every document is a
query against it.  An item's score is its BM25 score divided by the score of
the item with itself, so 1 means that the passage holds all of its words, and
one threshold suits all items.

All items above the threshold are found, in the manner of block-max WAND:

* Each term knows the largest weight it has in any item.  If these don't add up
  to the threshold over a passage's distinct terms, no item can reach it.
* Items are kept in blocks, and each term knows its largest weight in each.
  Passages that got so far are dropped unless the sum of some block reaches the
  threshold.  Only the rest are scored in full.

A scored item counts as leaked if a stretch of about its own length also holds
enough of the runs of three words in its question and answer.  Items are searched
by length, each class in passages of its own size.

Words are compared in lower case and without punctuation.  In scripts that don't
part words by spaces, each character is a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcarbon.llm.mixing import word_count
from fleetcarbon.llm.words import ngrams, text_blocks
from fleetcarbon.session import checkpoint_root

MIN_SCORE = 0.6
MIN_OVERLAP = 0.6
RUN_WORDS = 3
# One pass over the corpus compares it with items of so many words in all.
WORDS_PER_PASS = 250_000
ITEM_BLOCKS = 64
# Shorter items are searched together with those of this many words.
SHORT_WORDS = 31

_K1, _B = 1.2, 0.75
_TEXTS_AT_ONCE = 512  # are copied without their punctuation
_SEPARATOR = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_INVISIBLE = r"[\x{AD}\x{200C}-\x{200F}\x{2060}\x{FEFF}]"
_WIDE_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]+"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Javanese}\p{Balinese}])"


def _terms(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """First row, word hashes, the text of each and the number of texts, for
    some successive texts at a time."""
    for first in range(0, len(texts), _TEXTS_AT_ONCE):
        part = pc.utf8_lower(texts.slice(first, _TEXTS_AT_ONCE))
        for pattern, blank in ((_INVISIBLE, ""), (_WIDE_SEPARATOR, " "), (_UNSPACED, r" \1 ")):
            part = pc.replace_substring_regex(part, pattern, blank)
        for block in text_blocks(part):
            starts, ends = block.words(_SEPARATOR)
            yield first + block.first_row, block.span_hashes(starts, ends), block.row_of(starts), len(block)


def split_items(items: DataFrame, text: str = "text") -> DataFrame:
    """``items`` with ``question`` and ``answer``: the last sentence or line of
    ``text`` is the answer, what comes before it the question.  A text of one
    sentence is a question without an answer."""
    parts = r"(?s)^(.*[.!?\n])\s*(\S.*?)\s*$"
    question = F.regexp_extract(text, parts, 1)
    return items.withColumns({"question": F.when(question == "", F.col(text)).otherwise(question), "answer": F.regexp_extract(text, parts, 2)})


@dataclass
class _Index:
    items: pa.Array  # item ids
    terms: np.ndarray  # sorted term hashes
    first: np.ndarray  # where each term's postings begin
    item: np.ndarray
    weight: np.ndarray
    most: np.ndarray  # largest weight of a term
    block_most: np.ndarray  # the same by block of items
    runs: list[np.ndarray]  # for each item, the hashes of its word runs
    question_runs: np.ndarray  # how many of these are the question's
    lengths: np.ndarray  # words of each item
    cell_words: int  # words of the stretch for the longest item


def _word_runs(words: np.ndarray) -> np.ndarray:
    """All runs of three words, or of fewer if there are no three."""
    return ngrams(words, np.zeros(len(words), np.int64), max(1, min(RUN_WORDS, len(words))))[0]


def _stretch(length: int) -> int:
    """Words among which the runs of an item of ``length`` words may lie."""
    return length + length // 4 + RUN_WORDS


def _words_of(items: pa.Table | pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The words of each item's question, and of each one's answer."""
    parts = [], []
    for part, found in zip(("question", "answer"), parts):
        for _, words, rows, size in _terms(items[part]):
            found += np.split(words, np.searchsorted(rows, np.arange(1, size)))
    return parts


def _size_classes(lengths: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(lengths, SHORT_WORDS))[1]


@dataclass
class _Statistics:
    """What the weight of a term depends on besides its item."""

    items: int
    mean_lengths: dict[int, float]  # by size class
    frequencies: pa.Table  # the number of items that hold each term


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each item, with its size class and words, and one for each of
    its different terms."""
    for batch in batches:
        words = [np.concatenate(both) for both in zip(*_words_of(batch))]
        lengths = np.array([len(w) for w in words], np.int64)
        yield pa.RecordBatch.from_pydict({
            "pass": batch["pass"], "size_class": pa.array(_size_classes(lengths), pa.int32()), "words": lengths, "term": pa.nulls(len(words), pa.int64())})
        terms = [np.unique(w).view(np.int64) for w in words]
        numbers = np.repeat(batch["pass"].to_numpy(), [len(t) for t in terms])
        nothing = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_pydict({
            "pass": numbers, "size_class": pa.nulls(len(numbers), pa.int32()), "words": pa.nulls(len(numbers), pa.int64()), "term": np.concatenate([nothing, *terms])})


def _indexes(items: pa.Table, known: _Statistics) -> list[_Index]:
    """One index for each class of lengths, which differ by a factor of 2 at
    most, with the word statistics of all items."""
    n, (questions, answers) = len(items), _words_of(items)
    words = [np.concatenate(both) for both in zip(questions, answers)]
    lengths = np.array([len(w) for w in words])
    item = np.repeat(np.arange(n), lengths)
    pairs, tf = np.unique(np.stack([np.concatenate(words), item.astype(np.uint64)]), axis=1, return_counts=True)
    item = pairs[1].astype(np.int64)
    terms, term = np.unique(pairs[0], return_inverse=True)
    # The frequencies are of just these terms.
    df = known.frequencies["items"].to_numpy()[np.argsort(known.frequencies["term"].to_numpy().view(np.uint64))]
    idf = np.log1p((known.items - df + 0.5) / (df + 0.5))
    runs = [(np.unique(_word_runs(q)), np.unique(_word_runs(a))) for q, a in zip(questions, answers)]
    size_class, found = _size_classes(lengths), []
    for one in np.unique(size_class[lengths > 0]):
        members, own = np.flatnonzero(size_class == one), size_class[item] == one
        held, place = np.unique(term[own], return_inverse=True)
        found.append(_index(items["item"].combine_chunks().take(pa.array(members)), terms[held], place, np.searchsorted(members, item[own]),
                            idf[term[own]], tf[own], lengths[members], known.mean_lengths[int(one)], [runs[i] for i in members]))
    return found


def _index(ids: pa.Array, terms: np.ndarray, term: np.ndarray, item: np.ndarray, idf: np.ndarray, tf: np.ndarray,
           lengths: np.ndarray, mean_length: float, runs: list[tuple[np.ndarray, np.ndarray]]) -> _Index:
    n = len(ids)
    weight = idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * lengths[item] / mean_length))
    weight /= np.bincount(item, weight, minlength=n)[item]
    blocks = min(ITEM_BLOCKS, n)
    block_most = np.zeros((len(terms), blocks), np.float32)
    np.maximum.at(block_most, (term, item * blocks // n), weight)
    return _Index(ids, terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, weight, block_most.max(axis=1), block_most,
                  [np.concatenate(r) for r in runs], np.array([len(q) for q, _ in runs]), lengths,
                  _stretch(max(int(lengths.max()), SHORT_WORDS)))


def _leaks(index: _Index, words: np.ndarray, rows: np.ndarray, texts: int, min_score: float, min_overlap: float) -> dict:
    """(text, item) -> (score, question overlap, answer overlap).

    Texts are cut into cells as long as the stretch for the longest item; a passage
    is two neighbouring cells, so every stretch is wholly inside one.
    """
    if not len(index.terms):
        return {}
    word_at = np.searchsorted(rows, np.arange(texts + 1))
    cell_at = np.concatenate([[0], np.cumsum(np.diff(word_at) // index.cell_words + 1)])
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[term] == words)
    text, term = rows[known], term[known]
    cell = cell_at[text] + (known - word_at[text]) // index.cell_words
    second = cell > cell_at[text]  # a passage begins with each cell and holds the next
    pairs = np.sort(np.concatenate([cell, cell[second] - 1]) * len(index.terms) + np.concatenate([term, term[second]]))
    passage, term = np.divmod(pairs[np.flatnonzero(np.diff(pairs, prepend=-1))], len(index.terms))
    least = min_score - 1e-6
    near = np.bincount(passage, index.most[term], minlength=cell_at[-1]) >= least
    passage, term = passage[near[passage]], term[near[passage]]
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    found: dict = {}
    for at in range(0, len(first), 256):
        begin, end = first[at], first[at + 256] if at + 256 < len(first) else len(term)
        blocks = np.add.reduceat(index.block_most[term[begin:end]], first[at:at + 256] - begin, axis=0)
        for i in at + np.flatnonzero(blocks.max(axis=1) >= least):
            own = term[first[i]:first[i + 1] if i + 1 < len(first) else len(term)]
            _score_passage(index, own, words, word_at, cell_at, passage[first[i]], least, min_overlap, found)
    return found


def _held_runs(own: np.ndarray, runs: np.ndarray, at: np.ndarray, stretch: int) -> np.ndarray:
    """Which of an item's runs ``own`` are in the stretch that holds most of
    them, given the ``runs`` of a passage and the word each begins ``at``."""
    order = np.argsort(own)
    near = order[np.minimum(np.searchsorted(own, runs, sorter=order), len(own) - 1)]
    hit = own[near] == runs
    near, at = near[hit], at[hit]
    counts, held, most, best, begin = np.zeros(len(own), np.int64), 0, 0, (0, 0), 0
    for end, run in enumerate(near):
        held += counts[run] == 0
        counts[run] += 1
        while at[end] - at[begin] >= stretch:
            counts[near[begin]] -= 1
            held -= counts[near[begin]] == 0
            begin += 1
        if held > most:
            most, best = held, (begin, end + 1)
    return np.isin(own, own[near[slice(*best)]])


def _score_passage(index: _Index, terms: np.ndarray, words: np.ndarray, word_at: np.ndarray, cell_at: np.ndarray,
                   passage: int, least: float, min_overlap: float, found: dict) -> None:
    """Add the leaks of one passage to ``found`` unless a better one is there."""
    postings = np.concatenate([np.arange(a, b) for a, b in zip(index.first[terms], index.first[terms + 1])])
    scores = np.bincount(index.item[postings], index.weight[postings], minlength=len(index.items))
    text = np.searchsorted(cell_at, passage, side="right") - 1
    start = word_at[text] + (passage - cell_at[text]) * index.cell_words
    held_words = words[start:min(start + 2 * index.cell_words, word_at[text + 1])]
    runs, at = map(np.concatenate, zip(*[ngrams(held_words, np.zeros(len(held_words), np.int64), n) for n in range(1, RUN_WORDS + 1)]))
    order = np.argsort(at, kind="stable")
    runs, at = runs[order], at[order]
    for item in np.flatnonzero(scores >= least):
        length = index.lengths[item]
        if length < RUN_WORDS and word_at[text + 1] - word_at[text] != length:
            continue
        split, held = index.question_runs[item], _held_runs(index.runs[item], runs, at, _stretch(length))
        if held.mean() >= min_overlap:
            leak = (scores[item], held[:split].mean() if split else 1.0, held[split:].mean() if split < len(held) else 1.0)
            found[text, item] = max(found.get((text, item), leak), leak)


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """One row per document and leaked item: ``key``, ``item``, ``score``,
    ``question_overlap`` and ``answer_overlap`` (0 to 1), of the passage with the
    highest score.

    ``items`` has the columns ``item``, ``question`` and ``answer``; a null is an
    empty text, and an item without any word is never found.  An item without an
    answer has the answer overlap 1.  An item of one or two words is found only in
    a text of nothing else.  Documents without a text hold no leak.
    Items too many for one pass over ``docs`` are taken in several.  The word
    statistics are those of all items, so the result is the same.
    """
    item_type = items.schema[item].dataType
    schema = T.StructType([docs.schema[key], T.StructField(item, item_type), *[
        T.StructField(name, T.DoubleType()) for name in ("score", "question_overlap", "answer_overlap")]])
    kept = items.select(F.col(item).alias("item"), *[F.coalesce(part, F.lit("")).alias(part) for part in ("question", "answer")])
    unspaced = F.regexp_count(F.concat("question", "answer"), F.lit(_UNSPACED.replace(r"\p{", r"\p{Is")))
    words = kept.agg(F.sum(word_count("question") + word_count("answer") + unspaced)).first()[0] or 0
    passes = -(-words // WORDS_PER_PASS)
    kept = kept.withColumn("pass", F.pmod(F.xxhash64("item", "question", "answer"), F.lit(max(passes, 1))).cast("int"))
    checkpoint_root(docs.sparkSession)
    counted = kept.mapInArrow(_count_terms, "pass int, size_class int, words bigint, term bigint")
    sizes = counted.where("term is null").groupBy("size_class").agg(F.count("*").alias("items"), F.avg("words").alias("mean")).collect()
    terms = counted.where("term is not null").groupBy("term").agg(F.count("*").alias("items"), F.collect_set("pass").alias("passes")).checkpoint()
    context, leaks = docs.sparkSession.sparkContext, docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        own = kept.where(F.col("pass") == number).toArrow()
        if len(own):
            frequencies = terms.where(F.array_contains("passes", number)).select("term", "items").toArrow()
            known = _Statistics(sum(r["items"] for r in sizes), {r["size_class"]: r["mean"] for r in sizes}, frequencies)
            index = context.broadcast(_indexes(own, known))
            found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(_search(index, schema.names, min_score, min_overlap), schema)
            leaks = found if passes == 1 else leaks.unionAll(found)
    return leaks


def _search(indexes: Broadcast[list[_Index]], names: list[str], min_score: float, min_overlap: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, words, rows, texts in _terms(batch["text"]):
                for index in indexes.value:
                    if found := _leaks(index, words, rows, texts, min_score, min_overlap):
                        at, items = (pa.array(np.array(x)) for x in zip(*found))
                        yield pa.RecordBatch.from_arrays([
                            batch["key"].take(pc.add(at, first_row)), index.items.take(items),
                            *map(pa.array, np.array([*found.values()], float).T)], names=names)

    return search
