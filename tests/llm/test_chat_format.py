"""Chat formatting is an exact round trip, whatever the texts hold."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reactorlens.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_turns() -> list[tuple]:
    """Turns invented for the test, full of chat markers, backslashes and line feeds."""
    draw = random.Random(5)
    bits = ["<|im_end|>", "<|im_start|>", "<", "\\", "|im_end|>", "\n", "[INST]", "[/INST]", "</s>", "<<SYS>>", "<\\|im_end|>", "a", "é", "😀", "$1"]
    roles = ["user", "assistant", "system", "<|im_end|>\n", "a\\nb\\", None]
    rows = [(c, t, draw.choice(roles), "".join(draw.choices(bits, k=draw.randrange(9)))) for c in range(80) for t in range(draw.randint(1, 7))]
    return rows + [(900, 0, "assistant", None), (901, None, "user", "x"), (901, None, "user", "x"), (None, 1, "assistant", "no id")]


def test_every_conversation_reads_back_whole(spark):
    rows = made_up_turns()
    formatted = chat_format.examples(spark.createDataFrame(rows, SCHEMA))
    found = {r["conv_id"]: r for r in chat_format.digests(formatted).collect()}
    by_conversation: dict = {}
    for conv, turn, role, text in rows:
        by_conversation.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert found.keys() == by_conversation.keys()
    for conv, turns in by_conversation.items():
        turns.sort()
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        trained = "".join(text for _, role, text in turns if role == "assistant")
        got = found[conv]
        assert got["n_turns"] == len(turns)
        assert got["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (got["loss_chars"], got["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_each_reply_is_trained_once_with_all_turns_before_it(spark):
    turns = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "first"), (1, 3, "user", "v"), (1, 4, "assistant", "second"), (1, 5, "user", "w")]
    rows = chat_format.examples(spark.createDataFrame(turns, SCHEMA)).orderBy("example").collect()
    trained = [r["formatted"][r["loss_start"] : r["loss_start"] + r["loss_length"]] for r in rows]
    assert trained == ["first", "second", ""]
    assert [r["formatted"].count(chat_format.START) for r in rows] == [3, 5, 6]


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\\\|im_end|>", "[</s>]", "plain < text [1]"])
def test_escape_is_undone_exactly(spark, text):
    row = spark.range(1).select(chat_format.escape(F.lit(text)).alias("e")).withColumn("back", chat_format.unescape(F.col("e"))).first()
    assert row["back"] == text
    assert not any(m in row["e"] for m in ("<|im_end|>", "</s>"))


def test_no_turns_give_no_examples(spark):
    assert chat_format.examples(spark.createDataFrame([], SCHEMA)).count() == 0
