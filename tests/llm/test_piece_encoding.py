"""Pieces and decoded texts equal those of the sentencepiece library."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from reactorlens.llm import piece_encoding, queries

TEXTS = [
    "", None, " ", "  a  b ", "a\tb\nc\r\n\x00d", "▁x ▁▁", "<s>a</s> <unk> <0x0A>", "日本語のテキスト" * 40, "😀😀 ́é ａ①ﬁ x",
    " " * 77, "x" + " " * 33 + "y", "=" * 3000, "word. " * 5000, "\n\n\n",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))


def test_documents_are_encoded_and_decoded_as_by_the_library(spark, library, tmp_path):
    draw = random.Random(3)
    drawn = ["".join(draw.choice("aeiotnhs  _-éñ日\n0x") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    texts = [*TEXTS, *drawn, drawn[0]]
    rows = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(texts)], "doc_id long, text string, ids string")
    model = queries.tokenizer_file("piece_bpe_32k.model")
    found = piece_encoding.decoded(piece_encoding.encoded(rows, model), model).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = library.encode(texts[row["doc_id"]] or "")
        assert (row["ids"], row["decoded"]) == (expected, library.decode(expected)), row["text"]

    rows.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in queries.encoded_documents(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert piece_encoding.encoded(rows.limit(0), model).count() == 0


def test_any_ids_decode_as_by_the_library(library):
    coder = piece_encoding.PieceCoder(library.serialized_model_proto())
    draw = random.Random(4)
    for _ in range(3000):
        ids = [draw.randrange(draw.choice([262, 32000])) for _ in range(draw.randint(0, 8))]
        assert coder.decode(ids) == library.decode(ids), ids
