"""Quality rules judged per host.

Each text is measured on its own.  A rule's failures are then counted per
host, each host's failure rate is drawn towards the rate of all hosts by a
beta prior fitted to them, and a host whose rate stays too high takes all of
its texts with it.  The prior keeps a host with two texts, both bad, from
being judged like one with two thousand.

The rate can also tighten the limits of :func:`quality_rules` for the texts of
a host.  Then clean texts of a bad host stay, and doubtful ones go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.words import IS_SPACE, mix, ngrams, text_blocks
from fleetcarbon.operators.joins import bounded_broadcast
from fleetcarbon.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
MAX_HOST_RATE = 0.6
VERDICT_COLUMNS = ("host_rate", "worst_rule", "host_doubt", "host_rejected")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _measure(texts: pa.Array) -> np.ndarray:
    out = np.zeros((len(_MEASURES), len(texts)), np.int64)
    for block in text_blocks(texts):
        n = len(block)
        starts, ends = block.words()
        rows = block.row_of(starts)

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])

        # A byte of the form 10xxxxxx continues a character.
        character = (block.data & 0xC0) != 0x80

        line_starts, line_ends, line_rows = block.lines(starts, rows)
        lines = mix(block.span_hashes(line_starts, line_ends) + mix(line_rows.astype(np.uint64)))
        _, firsts = np.unique(lines, return_index=True)
        again = np.ones(len(lines), bool)
        again[firsts] = False

        grams, first = ngrams(block.span_hashes(starts, ends), rows, 3)
        _, inverse, counts = np.unique(mix(grams + mix(rows[first].astype(np.uint64))), return_inverse=True, return_counts=True)
        repeated = first[counts[inverse] > 1]
        covered = np.zeros(len(starts), bool)
        for i in range(3):
            covered[repeated + i] = True

        out[:, block.first_row:block.first_row + n] = [
            np.bincount(rows, minlength=n), per_text(character & ~IS_SPACE[block.data]), per_text(_IS_SYMBOL[block.data]),
            np.bincount(line_rows[again], minlength=n), np.bincount(rows[covered], minlength=n),
            np.bincount(line_rows, minlength=n)]
    return out


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text (null: all 0).

    ``n_words``; ``word_chars``, the characters of its words; ``n_symbols``,
    those among ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words inside a window of three words that
    occurs at least twice; ``n_lines``, lines with a word.  Columns of these names are replaced.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{m}: bigint" for m in _MEASURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(m) for m in _measure(texts)], list(_MEASURES))

    measured = docs.withColumn("_measures", measure(text))
    return measured.withColumns({m: F.col("_measures")[m] for m in _MEASURES}).drop("_measures")


def quality_rules(doubt: Column | float = 0.0) -> dict[str, Column]:
    """Conditions on the measures of a text, by name, each true where it fails.

    ``doubt`` (0 to 1) moves every limit from the one that any text must keep to
    the one for texts of a host that fails twice as often as all do.  A table whose cells are
    parted by ``|`` has about one symbol for two words and keeps both.
    """
    doubt = doubt if isinstance(doubt, Column) else F.lit(doubt)

    def limit(any_text: float, doubtful: float) -> Column:
        return F.lit(any_text) + doubt * (doubtful - any_text)

    words = F.col("n_words")
    return {
        "short": words < limit(50, 75),
        "repetitive": F.col("n_repeat_words") > limit(0.5, 0.35) * words,
        "symbols": F.col("n_symbols") > limit(1.0, 0.6) * words,
        "repeated lines": F.col("n_dup_lines") > limit(0.5, 0.35) * F.col("n_lines"),
        "word length": (F.col("word_chars") < limit(3.0, 3.5) * words) | (F.col("word_chars") > limit(10.0, 8.0) * words),
    }


def host_verdicts(judged: DataFrame, host: str, rules: dict[str, Column], max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: ``host``, ``n_docs``, ``host_rate`` (the largest of
    its shrunk failure rates), ``worst_rule``, ``host_doubt`` and ``host_rejected``.

    ``host_doubt`` (0 to 1) compares the host with all others: it is 0 if no rate
    is above the mean of all rows, and 1 from twice that mean on.

    ``rules`` maps a name to a condition that is true where a row fails; null
    counts as passed.  Rows without a host belong to none.  The prior of a rule
    has the mean of all rows and the spread of the hosts' rates beyond what
    chance explains; equal hosts are drawn to that mean entirely.
    """
    checkpoint_root(judged.sparkSession)
    totals = (judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
              .agg(F.count("*").alias("n_docs"), *[F.count_if(failed).alias(f"_f{i}") for i, failed in enumerate(rules.values())])).checkpoint()
    sums = [x for i in range(len(rules)) for x in (F.sum(f"_f{i}").alias(f"f{i}"), F.sum(F.col(f"_f{i}") ** 2 / F.col("n_docs")).alias(f"squares{i}"))]
    over_all = totals.agg(F.sum("n_docs").alias("n"), F.count("*").alias("hosts"), *sums).first()
    n, rates, excess = over_all["n"] or 1, [], F.lit(0.0)
    for i, name in enumerate(rules):
        failed, mean = F.col(f"_f{i}"), (over_all[f"f{i}"] or 0) / n
        noise = mean * (1 - mean)
        between = ((over_all[f"squares{i}"] or 0) - n * mean * mean - (over_all["hosts"] - 1) * noise) / n
        strength = min(max(noise / between - 1, 1.0), float(n)) if between > 0 else float(n)
        rate = (failed + mean * strength) / (F.col("n_docs") + strength)
        rates.append(F.struct(rate.alias("rate"), F.lit(name).alias("rule")))
        excess = F.greatest(excess, rate / mean - 1) if mean else excess
    worst = F.greatest(*rates) if len(rates) > 1 else rates[0]
    return (totals.withColumn("_worst", worst)
            .select("host", "n_docs", F.col("_worst.rate").alias("host_rate"), F.col("_worst.rule").alias("worst_rule"), F.least(excess, F.lit(1.0)).alias("host_doubt"),
                    (F.col("_worst.rate") > max_rate).alias("host_rejected")))


def apply_host_verdicts(docs: DataFrame, verdicts: DataFrame, host: str) -> DataFrame:
    """``docs`` with ``host_rate``, ``worst_rule``, ``host_doubt`` and
    ``host_rejected`` of their host; rows without a host are not rejected."""
    own = verdicts.select(F.col("host").alias("_host"), *VERDICT_COLUMNS)
    joined = docs.drop(*VERDICT_COLUMNS).join(bounded_broadcast(own), F.col(host) == F.col("_host"), "left")
    return joined.drop("_host").withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
