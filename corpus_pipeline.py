"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, one document of each group of near-duplicates stays, personal data is
masked, sources are mixed to their target weights, and the result is packed into sequences
of 4096 tokens. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reactorlens.llm import mixture, packing, pii, simhash_dedup, toxicity
from reactorlens.llm.queries import tokenizer_file
from reactorlens.llm.tables import keep, read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.5 by a classifier trained on the labelled ones."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(rows, model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are linked by
    steps of at most three bits."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    return pii.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until sources have their share of words."""
    sizes = docs.groupBy("source").agg(F.sum(mixture.word_count("text")).alias("source_size"))
    targets = mixture.source_targets(mixture.cycled_weights(sizes))
    return mixture.repeat_rows(mixture.with_copies(docs, targets, "doc_id", "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids, each placed in a sequence of at most 4096 tokens."""
    pieces = keep(packing.tokenised_pieces(docs, tokenizer_file()), "token_pieces")
    return packing.pack(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each one's result is written and reread."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
