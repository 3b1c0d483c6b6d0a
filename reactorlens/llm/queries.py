"""The corpus jobs over a folder of corpus tables: each takes (spark, folder) and returns a
lazy DataFrame. They set the parameters and shape the results; the work is in the modules
of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reactorlens.llm import co_training, impact_search, language_id, mixture, packing, piece_encoding, pii, simhash_dedup, sketch_search, toxicity, vector_dedup, whitening
from reactorlens.llm.tables import keep, read
from reactorlens.llm.vectors import is_finite


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", mixture.word_count("text").alias("size"), F.xxhash64("text").alias("text_hash")
    )
    docs = keep(docs, "document_sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = mixture.source_targets(mixture.cycled_weights(sizes))
    taken = mixture.with_copies(docs, targets, "doc_id", "text_hash")
    return taken.select(
        "row.doc_id", "row.size", "source_size", "target", (F.col("copies") * F.col("row.size")).alias("taken"), "copies"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of each document: its tokens' checksum, sequence and place there."""
    pieces = packing.tokenised_pieces(read(spark, folder, "documents"), tokenizer_file())
    pieces = keep(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_pieces")
    return packing.pack(pieces)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, learnt from four fifths of the labelled documents."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data found by the plain patterns (counts and a digest of their
    places) and all that was found, disguised cases included."""
    found = pii.with_spans(read(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("plain_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    digest = F.sha2(listed("plain_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id of its near-duplicates."""
    groups = simhash_dedup.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by integer inner product of every vector whose id is divisible by
    100, among all other vectors. Of rows that share an id, the least vector counts."""
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    usable = read(spark, folder, "embeddings").where(is_finite("embedding") & F.col("vec_id").isNotNull())
    index = keep(usable.groupBy("vec_id").agg(F.min(codes).alias("codes")), "vector_codes")
    return impact_search.top_k(index, index.where("vec_id % 100 = 0"), k=10)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links at a cosine of 0.98 or more within its label, and its group."""
    return vector_dedup.near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.98)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its language, how sure that is, and what text and markup say alone."""
    return language_id.identify(read(spark, folder, "pages"), read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality, learnt from four fifths of the labelled documents."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    scored = co_training.score_quality(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out, F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many pieces it has, and digests of their ids and of the text decoded
    from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    pieces = piece_encoding.encoded(read(spark, folder, "documents").select("doc_id", "text"), model).select("doc_id", "ids")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return piece_encoding.decoded(pieces, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join("ids", ",")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and each of the eight strongest components: its whitened value there. A
    ``deviation`` beyond 64 bits is null."""
    usable = read(spark, folder, "embeddings").where(is_finite("embedding"))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    found = whitening.whitened(keep(usable.select("vec_id", codes.alias("codes")), "vector_codes"), count=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their common words, to find test
    passages in training data."""
    indexed = sketch_search.index(read(spark, folder, "documents"))
    return sketch_search.search(indexed, read(spark, folder, "benchmark"), k=10)
