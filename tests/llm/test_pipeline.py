"""What each stage of the corpus pipeline keeps, changes and returns."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reactorlens.llm import mixture
from tests.llm.test_documents import DOCS, made_up_docs

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "text_hash"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents made up for the test, with a column of their own called ``text_hash``, copies, an
    invented address, and a made-up insult in every fifth, which the labels mark as toxic."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(made_up_docs(), DOCS).select(*COLUMNS[:-1], F.lit("own").alias("text_hash"))
    more = [(1000 + i, "write to joe@example.com about the river and the stone house", "en", "s1", 60, "own") for i in range(3)]
    docs.unionByName(spark.createDataFrame(more, docs.schema)).write.parquet(f"{path}/documents.parquet")
    spark.range(400).selectExpr("id AS doc_id", "1 AS quality", "cast(id % 5 = 0 AS int) AS toxic").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").cache()


def test_toxic_documents_go(spark, docs, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    clean = {i for i in range(400) if i % 5}
    assert len(clean - ids) <= 3 and len({i for i in range(0, 400, 5)} & ids) <= 3


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and [i for i in ids if i >= 1000] == [1000]


def test_personal_data_is_masked_and_counted_anew(spark, docs, folder):
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    for r in masked.where("doc_id >= 1000").collect():
        assert r["text"] == "write to [EMAIL] about the river and the stone house" and r["n_chars"] == len(r["text"])
    unchanged = {(r["doc_id"], r["text"]) for r in masked.where("doc_id < 1000").collect()}
    assert unchanged == {(r["doc_id"], r["text"]) for r in docs.where("doc_id < 1000").collect()}


def test_sources_are_mixed_without_losing_columns(spark, docs, folder):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and {r[0] for r in mixed.select("text_hash").distinct().collect()} <= {"own", None}
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 4  # an id occurs twice, each at most twice
    words = lambda d: d.agg(F.sum(mixture.word_count("text"))).first()[0]
    assert words(mixed) == pytest.approx(1.5 * words(docs), rel=0.1)


def test_all_stages_end_in_full_sequences(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    filled: dict = {}
    for r in packed:
        assert len(r["ids"]) == 4 * r["length"]
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert len(filled) == math.ceil(sum(r["length"] for r in packed) / 4096)
    for places in filled.values():
        places.sort()
        assert [start for start, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
    assert not {r["doc_id"] for r in packed} & {1001, 1002}
