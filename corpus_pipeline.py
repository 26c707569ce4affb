"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on,
with the columns they came with; the last adds where each row is stored.  Between
stages the documents are written as Parquet and read again, so a stage that is
lost is repeated from its predecessor's files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.llm import decontamination, language, mixing, near_duplicates, sharding
from fleetcarbon.operators.joins import bounded_broadcast, without_keys
from fleetcarbon.session import workspace
from fleetcarbon.sources.tables import read_table

# A text this far from every language is in none of them: five standard deviations
# of the cosine of unrelated vectors.  Texts of few trigrams can't reach it reliably.
MIN_LANGUAGE_SCORE = 5 / language.DIMENSIONS**0.5
MIN_TRIGRAMS = 50
SHARDS = 16


def packed(docs: DataFrame) -> DataFrame:
    """Each document as one value ``doc``, so that columns which operators add
    and use can't clash with its own."""
    return docs.select(F.struct(*docs.columns).alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, and those long enough to be judged that
    resemble no labelled language.  Without any label, all with letters stay."""
    profiles = language.learn_profiles(docs)
    found = language.identify_language(packed(docs), profiles, text="doc.text").where("n_trigrams > 0")
    if len(profiles):
        found = found.where((F.col("n_trigrams") < MIN_TRIGRAMS) | (F.col("score") >= MIN_LANGUAGE_SCORE))
    return found.select("doc.*")


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The packed documents with ``row``, a number of its own for each, since ids
    may repeat or be null.

    The number says which of the stored files a row is in, and where.  Documents
    that aren't read from files are stored first, so that their numbers stay.
    """
    try:
        rows = docs.select(F.struct(*docs.columns).alias("doc"), "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        folder = workspace(spark, "corpus-rows")
        docs.write.parquet(folder)
        return with_row_keys(spark, spark.read.parquet(folder))
    files = rows.select("file_path").distinct().withColumn("file", F.row_number().over(Window.orderBy("file_path")))
    return rows.join(bounded_broadcast(files), "file_path").select("doc", (F.col("file") * F.lit(1 << 40) + F.col("row_index")).alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, one with the smallest id."""
    rows = with_row_keys(spark, docs)
    linked = near_duplicates.near_duplicates(rows.select("row", "doc.text"), key="row").where("n_links > 0").select("row", "class_id")
    linked = linked.join(rows.select("row", "doc.doc_id"), "row").checkpoint()
    first = linked.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    repeated = linked.select("row").join(first, "row", "left_anti").checkpoint()
    return without_keys(rows, repeated, "row").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    items = decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    rows = with_row_keys(spark, docs)
    leaks = decontamination.find_leaks(rows.select("row", "doc.text"), items, key="row")
    return without_keys(rows, leaks.select("row").checkpoint(), "row").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources follow their weights."""
    mixed = mixing.mix_sources(packed(docs), key="doc.doc_id", text="doc.text", source="doc.source")
    return mixing.repeat_rows(mixed).select("doc.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``shard``, the part of the corpus that the document is stored in.  If
    the documents have such a column, it stays, and the new one is ``shard_``
    (with as many underscores as it takes)."""
    name, taken = "shard", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return docs.withColumn(name, sharding.jump_shard(F.col("doc_id"), SHARDS))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
