"""Near duplicates, leaks, mixing, sharding, chats and revisits on small rows.

All texts, conversations and archive records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fleetcarbon.llm import chat, decontamination, language, mixing, near_duplicates, queries, revisits, sharding


def words(seed, n):
    return [f"w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(n)]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_CLASSES", 3)  # several parts a bucket
    texts, draw = [None, "", " ", "one two", "one two", "one  two three"], random.Random(3)
    for seed in range(4):
        base = words(seed, 120)
        texts += [" ".join(base)] * 3
        for _ in range(8):
            copy = list(base)
            for at in draw.sample(range(120), draw.randrange(1, 7)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, group = [0] * len(texts), list(range(len(texts)))
    for _ in texts:
        links = [0] * len(texts)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                    links[i] += 1
                    group[i] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("class_id", F.lit("x"))
    found = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r["class_id"], r["n_links"]) for r in found] == list(zip(group, links))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_found_and_verified(spark):
    item = " ".join(words(1, 20)) + ". " + " ".join(words(2, 10)) + "."
    items = spark.createDataFrame([(7, item), (8, "?!"), (9, None), (10, " ".join(words(3, 15)))], "item_id int, text string")
    filler = words(9, 4000)
    shuffled = item.replace(".", "").split()
    random.Random(1).shuffle(shuffled)
    texts = [" ".join(filler[:3000]) + "\n" + item.upper() + "\n" + " ".join(filler[3000:]), " ".join(filler), " ".join(shuffled), None, "", item + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    leaks = decontamination.find_leaks(docs, decontamination.split_items(items)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(0, 7), (5, 7)} and len(leaks) == 2
    assert all(r["score"] > 0.99 and r["question_overlap"] == 1 and r["answer_overlap"] == 1 for r in leaks)
    assert decontamination.find_leaks(docs, decontamination.split_items(items.limit(0))).count() == 0


def test_leaks_of_short_items_beside_a_long_one(spark):
    short, filler = words(31, 7), words(32, 3000)
    scattered = filler[:500] + short[:3] + filler[500:1000] + short[2:5] + filler[1000:1500] + short[4:] + filler[1500:]
    items = [(1, " ".join(short)), (2, " ".join(words(33, 5000))), (3, filler[0])]
    texts = [" ".join(scattered), " ".join(filler + short), filler[0] + "!", items[1][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    leaks = decontamination.find_leaks(docs, decontamination.split_items(spark.createDataFrame(items, "item_id int, text string")))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(1, 1), (2, 3), (3, 2)}


def test_leaks_in_any_script_and_punctuation(spark):
    chinese, quoted = "\u6625\u5929\u7684\u6cb3\u6c34\u6162\u6162\u5730\u6d41\u8fc7\u6751\u5e84", "it\u2019s the miller\u2019s dog \u2014 isn\u2019t it"
    items = spark.createDataFrame([(1, chinese), (2, quoted)], "item_id int, text string")
    texts = ["\u4eca\u65e5\uff0c" + chinese + "\u3002\u660e\u65e5", "So: it's the miller's dog - isn't it?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    leaks = decontamination.find_leaks(docs, decontamination.split_items(items))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(0, 1), (1, 2)}


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = {"a": 100, "b": 10, "c": 500, None: 0}
    rows = [(s, n) for s, n in sizes.items()]
    targets = mixing.source_targets(mixing.cycled_weights(spark.createDataFrame(rows, "source string, source_size bigint")))
    got = {r["source"]: r["target"] for r in targets.collect()}
    # b stops at 30; a and c share the other 580 as 1 to 3.
    assert got == {"a": 145.0, "b": 30.0, "c": 435.0, None: 0.0}


def test_mix_repeats_documents(spark):
    docs = spark.createDataFrame([(i, None if i % 50 == 0 else "w " * (i % 7 + 1), "ab"[i % 2], 1) for i in range(2000)],
                                 "doc_id bigint, text string, source string, target int")
    mixed = mixing.mix_sources(docs)
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] / r["target"] - 1) < 0.1
    assert mixed.agg(F.max("repeats")).first()[0] <= 3
    assert mixing.repeat_rows(mixed).count() == mixed.agg(F.sum("repeats")).first()[0]
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_short_documents_make_up_for_long_ones(spark):
    """About a fifth of the words of source b are in one
    document; extra columns keep their names and values."""
    docs = spark.createDataFrame([(i, "w " * (2000 if i == 1 else i % 90), "ab"[i % 2], i) for i in range(400)] + [(900, None, None, 900)],
                                 "doc_id bigint, text string, source string, below int")
    for seed in range(4):
        mixed = mixing.mix_sources(docs, seed=seed)
        assert mixed.where("below = doc_id").count() == 401
        taken = mixed.where("source is not null").groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"))
        assert all(abs(r["taken"] / r["target"] - 1) < 0.02 for r in taken.collect())


def test_a_large_source_among_many_gives_its_small_share(spark):
    """Half of the words are in one of 1,001 sources, which gives one document in 500."""
    half = 150_000
    docs = spark.range(2 * half).select(
        F.col("id").alias("doc_id"), F.lit("w w w w").alias("text"),
        F.when(F.col("id") < half, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 1000)).alias("source"))
    taken = mixing.mix_sources(docs, weights=(1,)).where("source = 'big'").agg(F.sum(F.col("size") * F.col("repeats")), F.first("target")).first()
    assert abs(taken[0] / taken[1] - 1) < 0.25
    long = spark.range(half).select(F.col("id").alias("doc_id"), F.lit("big").alias("source"), F.when(F.col("id") % 2 == 0, "w " * 40).otherwise("w").alias("text"))
    mixed = mixing.mix_sources(long.unionByName(docs.where(f"doc_id >= {half}")), weights=(1,))
    assert mixed.where("source = 'big' and size = 40 and repeats > 0").count() > 0


def test_clean_texts_stay_whatever_is_labelled(spark):
    prose = "the weather was fine and nobody in the village had expected that the old bridge would hold for another winter"
    texts = [prose, "Yes.", "A.", "12 + 3", None, "".join(random.Random(1).choices("абвгдежзиклмнопрст", k=150))]
    docs = spark.createDataFrame([(i, t, "en" if i == 0 else None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2} and kept.columns == docs.columns
    unlabelled = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r["doc_id"] for r in unlabelled.collect()} == {0, 1, 2, 5}


def test_rows_that_share_an_id_are_judged_on_their_own(spark, tmp_path):
    a, b, c, leak = (" ".join(words(seed, 40)) for seed in (21, 22, 23, 24))
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(5, a), (5, a), (None, a), (3, b), (7, b), (7, c), (None, leak), (3, leak + " more")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, once.collect())) == sorted([(5, a), (3, b), (7, c), (3, leak + " more")])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.limit(6).collect()))


def test_mix_of_no_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0


def test_one_more_shard_takes_its_share_only(spark):
    keys = spark.range(20_000).select(F.when(F.col("id") > 5, F.col("id")).alias("doc_id"))
    placed = keys.withColumns({"shard": sharding.jump_shard(F.col("doc_id"), 16), "grown": sharding.jump_shard(F.col("doc_id"), 17)})
    assert placed.where("grown <> shard and grown <> 16").count() == 0
    assert abs(placed.where("grown = 16").count() / 20_000 - 1 / 17) < 0.01
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1.2 * min(sizes)


def test_keys_jump_as_in_a_plain_loop(spark):
    def shard_of(key: int, shards: int) -> int:
        at = last = 0
        while at < shards:
            last, mixed = at, xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42)
            mixed = xxhash.xxh64_intdigest(at.to_bytes(8, "little"), mixed)
            at = int((at + 1) / ((mixed % 2**52 + 1) / 2**52))
        return last

    for shards in (1, 3, 16, 5000):
        placed = spark.range(500).select("id", sharding.jump_shard(F.col("id"), shards).alias("shard")).collect()
        assert [r["shard"] for r in placed] == [shard_of(r["id"], shards) for r in placed]


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 10)
    rows = spark.range(1000).select((F.col("id") % 300).alias("doc_id")).withColumn("shard", sharding.jump_shard(F.col("doc_id"), 4))
    slots = {}
    for r in sharding.number_rows(rows, "doc_id").collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_rows(rows.limit(0), "doc_id").count() == 0


def test_chats_read_back_what_was_written(spark):
    odd = ["<|end|>", r"<\|end|>", "<", "|>", r"\\<\\|x", None, "", "a\nb<|turn|>"]
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(odd)] + [(2, 0, "assistant", "x"), (3, 0, None, "y"), (None, 0, "user", "z")]
    chats = chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string").repartition(4))
    back = {r["conv_id"]: r for r in chats.withColumn("back", chat.read_back(F.col("formatted"))).collect()}
    assert [(t["role"], t["text"]) for t in back[1]["back"]] == [("user" if i % 2 == 0 else "assistant", t or "") for i, t in enumerate(odd)]
    assert {k: r["valid"] for k, r in back.items()} == {1: True, 2: False, 3: False, None: False}
    assert [s["loss"] for s in back[1]["segments"]].count(True) == 4


def test_chat_digests_equal_the_turns(spark):
    # Made-up turns that hold control strings.
    turns = [(c, i, "user" if i % 2 == 0 else "assistant", f"{i}<|text|> \\ <\\|{c}") for c in range(3) for i in range(c * 30 + 2)]
    turns += [(0, 2, "user", None), (0, 3, "assistant", None)]
    rows = {r["conv_id"]: r for r in queries.chat_digests(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").repartition(5)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation, row in rows.items():
        told = [(role, text or "") for c, _, role, text in turns if c == conversation]
        trained = "".join(text for role, text in told if role == "assistant")
        assert row["n_turns"] == len(told) and row["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in told))
        assert row["loss_chars"] == len(trained) and row["loss_sha256"] == sha(trained)
    assert len(rows) == 3


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: dt.datetime(2024, 5, d, h)
    records = [
        (1, "response", "http://www.a.org/x/", day(1), {"ETag": '"1"', "Content-Type": "text/html", "Age": "0"}),
        (2, "response", "https://a.org/x", day(3), {"ETag": '"2"'}),
        (3, "revisit", "https://A.org:443/x#top", day(2), {"etag": 'W/"1"', "Content-Type": "none", "Age": "9"}),
        (4, "revisit", "https://a.org/x", day(3, 1), {"ETag": '"1"'}),
        (5, "revisit", "https://a.org/x", day(3), {"ETag": '"1"'}),
        (6, "revisit", "https://b.org/", day(4), None), (7, "revisit", None, day(4), {}), (8, "revisit", "https://a.org/x", None, {}),
        (9, "request", "https://a.org/x", day(4), {}),
    ]
    frame = spark.createDataFrame(records, "record_id bigint, kind string, url string, captured_at timestamp, headers map<string,string>")
    found = {r["record_id"]: r for r in revisits.resolve_revisits(frame).collect()}
    assert {k: (r["outcome"], r["refers_to"]) for k, r in found.items()} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 1), 6: ("missing", None), 7: ("missing", None), 8: ("missing", None)}
    assert found[3]["headers"] == {"etag": 'W/"1"', "content-type": "text/html", "age": "9"}


def test_leaks_are_the_same_in_any_number_of_passes(spark, monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(12, 60))), " ".join(rng.choices(words, k=3))) for i in range(40)]
    items += [(90, *items[3][1:]), (91, *items[3][1:]), (92, None, "")]
    docs = []
    for i, question, answer in items[:40]:
        held = f"{question} {answer}".split()
        held = held[:len(held) * rng.randint(60, 100) // 100]  # partly copied
        docs.append((i, " ".join([*rng.choices(words, k=50), *held, *rng.choices(words, k=50)])))
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    table = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    one = {tuple(r) for r in decontamination.find_leaks(docs, table).collect()}
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 400)
    several = {tuple(r) for r in decontamination.find_leaks(docs, table).collect()}
    assert one == several and 20 < len(one) and {90, 91} <= {r[1] for r in one}


def test_a_language_of_one_repeated_text_is_learned(spark):
    rows = [("hello there, how are you", "en")] * 40 + [("guten tag, wie geht es", "de")] * 40 + [("bonjour, comment vas tu", "fr")] * 2
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert [*language.learn_profiles(labelled, max_texts=1)["lang"]] == ["de", "en", "fr"]
