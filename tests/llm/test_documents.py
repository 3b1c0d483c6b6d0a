"""Source mixing, personal data, and the classifiers, on small made-up rows."""

from __future__ import annotations

import random
import re
import time

import pytest

from reactorlens.llm import co_training, language_id, mixture, pii, queries, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, copies string, score string"


def made_up_docs(n: int = 400) -> list[tuple]:
    """Documents invented for the test; every fifth holds the made-up insult ``grumblefoot``."""
    draw = random.Random(4)
    words = {"en": "the and with house river stone".split(), "de": "der und mit haus fluss stein".split()}
    rows = []
    for i in range(n):
        lang = ("en", "de")[i % 2]
        text = draw.choices(words[lang], k=draw.randint(5, 60))
        if i % 5 == 0:
            text.insert(draw.randrange(len(text)), "grumblefoot" + draw.choice(["", "s", "!"]))
        rows.append((i, " ".join(text), lang, f"s{i % 4 if i % 3 else 0}", len(text), "r", "c", "x"))
    return rows + [(n, None, None, None, None, None, None, None), (n + 1, "", "en", None, 0, "", "", ""), (n + 1, "", "en", None, 0, "", "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).cache()


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100, 3.0), ("b", 1000, 1.0), ("c", 1000, 2.0), (None, 0, 3.0), ("d", 50, 0.0)], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    # 150 % of 2150 words; a is held at 200, the rest is shared 1 to 2, and c is held at 2000.
    assert found == pytest.approx({"a": 200, "b": 1025, "c": 2000, None: 0, "d": 0})


def test_mix_takes_what_the_targets_say(spark, docs):
    assert [r["n"] for r in spark.createDataFrame([("b",), (None,), ("a",)], "source string").transform(lambda d: mixture.ranked(d, "source", "n")).orderBy("n").collect()] == [0, 1, 2]
    sized = docs.withColumn("size", mixture.word_count("text"))
    sizes = sized.groupBy("source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "source_size")
    taken = mixture.with_copies(sized, mixture.source_targets(mixture.cycled_weights(sizes)), "doc_id").cache()
    assert taken.count() == docs.count()
    assert taken.selectExpr("max(copies)").first()[0] <= 2
    for r in taken.selectExpr("row.source", "target", "copies * row.size as words").groupBy("source", "target").sum("words").collect():
        assert r["sum(words)"] == pytest.approx(r["target"], rel=0.25, abs=60)
    mixed = mixture.repeat_rows(taken)
    assert mixed.columns == sized.columns
    assert mixed.count() == taken.selectExpr("sum(copies)").first()[0]


def test_documents_without_ids_are_drawn_one_by_one(spark, tmp_path):
    rows = [(None, f"word {i}", source) for i in range(400) for source in "abc"]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    taken = queries.source_mixture(spark, str(tmp_path)).groupBy("target").agg({"taken": "sum"}).collect()
    assert len(taken) == 3
    for r in taken:
        assert r["sum(taken)"] == pytest.approx(r["target"], rel=0.1)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_real(kind: str, found: str) -> bool:
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.mark.parametrize("signs", ["ab@@..01%+-_ (", "0123456789. -+("])
def test_plain_findings_equal_the_patterns(signs):
    draw = random.Random(6)
    for _ in range(20_000):
        text = "".join(draw.choices(signs, k=draw.randrange(40)))
        expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if is_real(k, m[0])]
        assert pii.plain_spans(text) == expected


@pytest.mark.parametrize("text, kind, found", [
    ("mail joe [at] host [dot] com now", "email", "joe [at] host [dot] com"),
    ("write to joe at host dot org.", "email", "joe at host dot org"),
    ("jоe@hоst.com", "email", "jоe@hоst.com"),
    ("call plus 4 4 20 7946 0958", "phone", "plus 4 4 20 7946 0958"),
    ("ip １９２.１６８.0.1 x", "ip", "１９２.１６８.0.1"),
    ("write to joe at host dot nl, please", "email", "joe at host dot nl"),
    ("write to joe dot doe at mail dot host dot co dot uk now", "email", "joe dot doe at mail dot host dot co dot uk"),
    ("write to joe at host.com. Thanks", "email", "joe at host.com"),
    ("my colleague joe.doe at host.com knows", "email", "joe.doe at host.com"),
    ("E-mail: joe at host.com", "email", "joe at host.com"),
    ("ping " + "0" * 5_000 + "1.1.1.1 now", "ip", "0" * 5_000 + "1.1.1.1"),
    ("ping 192 dot 168 dot 0 dot 1 now", "ip", "192 dot 168 dot 0 dot 1"),
    ("ping one nine two dot 168 dot zero dot one now", "ip", "one nine two dot 168 dot zero dot one"),
    ("Ruf +49 drei null eins zwei drei vier fünf sechs sieben an", "phone", "+49 drei null eins zwei drei vier fünf sechs sieben"),
    ("le +33 un deux trois quatre cinq six sept huit neuf zéro merci", "phone", "+33 un deux trois quatre cinq six sept huit neuf zéro"),
    ("al +34 nueve uno dos tres cuatro cinco seis siete ocho cero gracias", "phone", "+34 nueve uno dos tres cuatro cinco seis siete ocho cero"),
])
def test_disguises_are_found_in_place(text, kind, found):
    """The contact data is made up for the test."""
    assert [(k, text[a:b]) for k, a, b in pii.all_spans(text)[1]] == [(kind, found)]
    assert pii.redact(text) == text.replace(found, f"[{kind.upper()}]")


@pytest.mark.parametrize("clean", [
    "Look at the dot matrix. One two, buckle my shoe at 3.14.", "Look at the dot in the middle.", "We met at noon.It rained.",
    "She is an engineer at google.com and lives here.", "The team at booking.com", "Deals at amazon.de today", "Contact us at host.com.",
    "The prices at ebay.co.uk fell.", "He was editor at nytimes.com until May.", "My account at github.com is old.", "A review at imdb.com says so.",
    "Find us at host.com or read more at www.host.org.", "They arrive at some point in May.", "Sıx one, ſix two, SİX three.",
])
def test_clean_texts_stay(clean):
    assert pii.redact(clean) == clean


def test_odd_texts_stay(spark, docs):
    assert pii.redacted(docs).select("text").exceptAll(docs.select("text")).count() == 0
    assert pii.with_spans(docs.limit(0)).count() == 0


def test_toxic_texts_are_told_apart(spark, docs):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 5 = 0 and doc_id < 400 as int) as toxic").where("doc_id % 3 > 0")
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id % 3 = 0").collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0 and r["doc_id"] < 400) for r in scored) >= 0.97 * len(scored)
    unlearnt = toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r["score"] for r in unlearnt] == [0.5]


def test_quality_is_learnt_from_both_views(spark, docs):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 5 > 0 as int) as quality").where("doc_id % 3 = 1")
    scored = co_training.score_quality(docs, labels).where("doc_id < 400").collect()
    assert sum((r["quality"] >= 0.5) == (r["doc_id"] % 5 > 0) for r in scored) >= 0.9 * 400


def test_quality_learns_from_every_unlabelled_document(spark):
    """Rows made up for the test: no label covers the source ``rare``, whose texts are all bad."""
    words = {True: "clear careful useful lesson about rivers", False: "click cheap winner casino bonus now"}
    rows = [(i, words[i % 2 == 0], "book" if (i % 2 == 0) == (i // 7 % 5 > 0) else "forum", "en", 40) for i in range(20_000)]
    rows += [(20_000 + i, words[False], "rare", "en", 40) for i in range(8)] + [(30_000, None, "rare", "en", 40), (30_001, None, "unseen", "en", 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as quality")
    found = {r["doc_id"]: r["quality"] for r in co_training.score_quality(docs, labels).where("doc_id >= 30000").collect()}
    assert found[30_000] < found[30_001] - 0.1


def test_page_language_weighs_all_evidence(spark, docs):
    """Pages made up for the test: one has no text, one declares the wrong language."""
    rows = [(i, f"http://a.example.de/{i}", "<html lang='de'><p>der und mit haus fluss stein") for i in range(20)]
    rows += [(20, "http://a.example.de/x", None), (21, "http://b.example.com", '<html lang="de"><p>' + "the and with house river stone " * 9), (22, None, ""), (22, None, "")]
    found = language_id.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()
    by_page = {r["page_id"]: r["language"] for r in found}
    assert len(found) == len(rows)
    assert by_page[20] == "de" and by_page[21] == "en" and by_page[0] == "de"


def test_rare_languages_are_learnt(spark):
    rows = [(f"the house number {i}", "en") for i in range(500)] + [("talo on joen rannalla", "fi")]
    languages, likelihoods = language_id.fit_text_model(spark.createDataFrame(rows, "text string, lang string"), 10)
    assert languages == ["en", "fi"] and likelihoods.shape[1] == 2


def test_languages_are_learnt_over_many_partitions(spark):
    """More tasks than languages, so some have nothing to count."""
    rows = [("the house", "en"), ("das haus", "de")] * 20
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(12)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert language_id.fit_text_model(texts)[0] == ["de", "en"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_pages_without_known_languages(spark, docs):
    pages = spark.createDataFrame([(1, "http://a.de/x", "<html lang=de>hallo"), (2, None, None)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in language_id.identify(pages, docs.limit(0)).collect()}
    assert found[1]["declared"] == "de" and found[1]["host"] == "a.de" and found[1]["language"] is None and len(found) == 2
    assert language_id.identify(pages.limit(0), docs).count() == 0


def test_declared_language_is_found_anywhere(spark):
    pages = [
        ("<!-- <html lang=fr> " + "x" * 9_000 + " --><HTML lang='de-AT'>", "de"), (" " * 9_000 + "<html lang=es>", "es"),
        ("<html data-x='" + "x" * 9_000 + "' lang=\"en\">", "en"), ("<html><p lang=de>", ""), (None, ""),
    ]
    found = spark.createDataFrame(pages, "html string, lang string").select(language_id.declared_language("html").alias("found"), "lang")
    assert all(r["found"] == r["lang"] for r in found.collect())


@pytest.mark.parametrize("long", ["a." * 100_000, " " * 200_000, "1" * 200_000, "+1(" * 60_000, "one " * 50_000, "a@" * 100_000, "a dot " * 30_000, "a at b dot " * 20_000, "x at " + "b." * 100_000, "1 dot " * 30_000, "1.2." * 50_000])
def test_long_runs_take_no_longer_than_their_length(long):
    started = time.process_time()
    pii.redact(long + " [at] x dot com " + long)
    assert time.process_time() - started < 20
