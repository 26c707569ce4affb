"""Language profiles, personal data, secrets and host rules on small rows.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from fleetcarbon.llm import host_rules, language, personal_data, queries, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t ", "a", "a b c a b c", "one two\none two\n\n one two\nthree", "x\x0by\x0cz w é😀 <|>&",
    "same\nsame\nsame", "w " * 300, "long " + "ab" * 50_000,
]


def texts_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("score", F.lit("kept"))


def test_languages_are_told_apart(spark):
    english = ["the cat sat on the mat and the dog ran to the house", "there is nothing that the weather would not change"]
    german = ["die katze und der hund sind nicht in das haus gegangen", "es gibt nichts was das wetter nicht ändern würde"]
    labelled = spark.createDataFrame([(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "fr"), ("ohne", None)], "text string, lang string")
    profiles = language.learn_profiles(labelled)
    assert list(profiles["lang"]) == ["de", "en"]
    asked = ["the house and the weather", "das haus und das wetter", None, "", "12 + 34 = 46", "THE HOUSE"]
    docs = texts_of(spark, asked)
    rows = language.identify_language(docs, profiles).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    unknown = language.identify_language(docs, language.learn_profiles(labelled.where("lang = 'xx'"))).collect()
    assert {r["lang_pred"] for r in unknown} == {"und"}
    assert language.identify_language(docs.limit(0), profiles).count() == 0


def test_personal_data_values(spark):
    found = {
        "write a.b+c@mail.example.org. now": [("email", "a.b+c@mail.example.org")],
        "@b.com a@b a@b..c x@y.z@q.r": [("email", "x@y.z")],
        "1.2.3.4.5.6.7.8 and 999.1.1.1 at 10.0.0.256": [("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112": [("card", "4111 1111 1111 1111")],
        "call +44 (0)20 7946 0958 or +1 2": [("phone", "+44 (0)20 7946 0958")],
        "IBAN: GB82 WEST 1234 5698 7654 32 ABC, iban GB82WEST12345698765431": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "ftp://user:pw@host/x": [("login", "user:pw")],
        "1" * 20_000: [],
    }
    for text, expected in found.items():
        assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.spans_of(text)] == expected
    rows = personal_data.find_personal_data(texts_of(spark, [None, "", "é a@b.co"])).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["personal_data"]] for r in rows] == [[], [], [("email", 2, 8)]]


def test_secret_values(spark):
    body = "a" * 15 + "B1" * 7 + "z"
    token = "ghp_" + body + secret_scan.checksum_digits(body)
    found = {
        "PassWord = 'hunter22' secret:abc": [("assign", "PassWord = 'hunter22")],
        "toKen=abcdefgh İ token=abcdefgh": [("assign", "token=abcdefgh")],
        "AKIA" + "B" * 16 + " AKIAB akia" + "b" * 16: [("access", "AKIA" + "B" * 16)],
        "0123456789abcdef01234567 ABCDEF0123456789ABCDEF01": [("hex", "0123456789abcdef01234567")],
        token + " " + token[:-1] + "!": [("checked", token)],
    }
    for text, expected in found.items():
        assert [(secret_scan.KINDS[k], text[s:e]) for s, k, e in secret_scan.spans_of(text)] == expected
    assert [r["secrets"] for r in secret_scan.find_secrets(texts_of(spark, [None, ""])).collect()] == [[], []]


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    rows = host_rules.measure_texts(texts_of(spark, TEXTS)).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        assert tuple(row[m] for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures(text)


def test_hosts_are_judged_with_a_prior(spark):
    judged = spark.createDataFrame(
        [("bad", i < 95) for i in range(100)] + [("good", i < 5) for i in range(100)] + [("fine", False)] * 100
        + [("tiny", True)] + [(None, True)], "host string, failed boolean")
    verdicts = host_rules.host_verdicts(judged, "host", {"rule": F.col("failed")})
    rejected = {r["host"]: r["host_rejected"] for r in verdicts.collect()}
    assert rejected == {"bad": True, "good": False, "fine": False, "tiny": rejected["tiny"]}
    rates = {r["host"]: r["host_rate"] for r in verdicts.collect()}
    assert rates["tiny"] < 1 and abs(rates["bad"] - 0.95) < 0.02
    kept = host_rules.apply_host_verdicts(judged, verdicts, "host")
    assert kept.count() == judged.count() and not kept.where("host is null").first()["host_rejected"]
    assert host_rules.host_verdicts(judged.limit(0), "host", {"rule": F.col("failed")}).count() == 0


def test_junk_goes_and_clean_documents_stay_whatever_their_host(spark, tmp_path):
    def prose(n):
        return " ".join(f"word{i}" for i in range(n))

    texts = {
        "clean": prose(200), "table": " | ".join(prose(200).split()), "edge": prose(55), "symbols": prose(200).replace(" ", "### "),
        "lines": "\n".join([prose(60)] + ["once more"] * 9), "long": " ".join(f"{i}" + "x" * 20 for i in range(99)), "short": "too short",
    }
    rows = [("good", "clean")] * 60 + [("bad", "short")] * 60 + [(host, kind) for host in ("good", "bad", None) for kind in texts]
    docs = [(i, host, kind, texts[kind]) for i, (host, kind) in enumerate(rows)]
    frame = spark.createDataFrame(docs, "doc_id bigint, source string, kind string, text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    judged = queries.document_quality(spark, str(tmp_path)).join(frame, "doc_id")
    kept = {(r["source"], r["kind"]) for r in judged.where("kept").collect()}
    assert kept == {(host, kind) for host in ("good", "bad", None) for kind in ("clean", "table", "edge")} - {("bad", "edge")}
