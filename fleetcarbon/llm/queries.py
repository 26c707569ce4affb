"""Named queries over the corpus tables of a folder.

Each is a function of ``(spark, tables_dir)`` that applies one operator, with
its production settings, to the whole table it is meant for.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.llm import (chat, decontamination, host_rules, language, mixing, near_duplicates, personal_data, resampling,
                             secret_scan, sharding, subwords)
from fleetcarbon.llm.repetitions import collapse_repetitions
from fleetcarbon.session import checkpoint_root
from fleetcarbon.sources.tables import read_table


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _digest(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.sha2(personal_data.joined_spans(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of every document.  A quarter of the documents,
    chosen by id, teaches nothing and measures the accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, into="spans").drop("text")
    base = personal_data.KINDS[:4]
    return found.select("doc_id", *[_count("spans", k).alias(f"n_{k}") for k in base],
                        _digest("spans", base).alias("base_sha256"), personal_data.joined_spans(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, into="spans").drop("text")
    base = secret_scan.KINDS[:3]
    return found.select("doc_id", *[_count("spans", k).alias(f"n_{k}") for k in base],
                        _digest("spans", base).alias("base_sha256"), personal_data.joined_spans(F.col("spans")).alias("spans"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reads turns and trained texts back from
    the result, as counts and digests."""
    chats = chat.format_chats(turns)
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"])), "")
    written = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumns({"_turns": chat.read_back(F.col("formatted")), "_trained": trained}).select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("_trained").cast("bigint").alias("loss_chars"), F.sha2("_trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures every document and keeps those within the limits, which are
    tighter for a source whose documents fail more often than all do.  ``base_failed`` tells
    the short and repetitive ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    checkpoint_root(spark)
    measured = host_rules.measure_texts(docs).drop("text").checkpoint()
    rules = host_rules.quality_rules()
    verdicts = host_rules.host_verdicts(measured, "source", rules)
    judged = host_rules.apply_host_verdicts(measured, verdicts, "source")
    strict = host_rules.quality_rules(F.coalesce("host_doubt", F.lit(0.0)))
    return (judged.withColumns({"base_failed": rules["short"] | rules["repetitive"], "kept": ~reduce(or_, strict.values())})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate", "host_doubt"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, so that the
    sources' shares follow their weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places every document in one of 16 shards by its id, and says where it
    would be with 17."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = docs.withColumns({"shard": sharding.jump_shard(F.col("doc_id"), 16), "grown_shard": sharding.jump_shard(F.col("doc_id"), 17)})
    return sharding.number_rows(placed, "doc_id", ("text_crc32",)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many other
    documents it is linked to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold an item of the benchmark, with that item."""
    items = decontamination.split_items(read_table(spark, tables_dir, "benchmark"))
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), items)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encodes every document with a SentencePiece model and decodes it again, as
    counts and digests.  The model is ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names, unless a file is given."""
    model = Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = subwords.encode_texts(docs, model).drop("text")
    return subwords.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document's words: their number, the longest one,
    and digests of all runs and of the text without repeated words."""
    found = collapse_repetitions(docs.select("doc_id", "text")).select("doc_id", "repetitions.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    found = found.withColumn("_best", longest)
    length, period = F.col("_best.length"), -F.col("_best.shorter")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_best.before")).alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a tenth of the documents so that they resemble the benchmark's texts."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
