"""Chat conversations as training examples, one for each assistant turn.

Prefix-target expansion: an example holds all turns up to one assistant turn, and only
that reply is trained on. What follows the last reply is kept as an example with nothing
to train on, so the formatted output holds every conversation whole.

A turn is written ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Chat markers inside a role or text would be read as markers again, so a backslash is
put after their first character, and one more for each that is there already. That is
undone exactly by taking one backslash out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of the chat markers that tokenizers know.
_MARKER_ENDS = r"\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_MARKER_ENDS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_MARKER_ENDS})", "$1$2$3")


def _line(role: Column) -> Column:
    """A role on one line: backslashes and line feeds in it are written out."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unline(line: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(line, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    return unescape(plain)


def examples(turns: DataFrame) -> DataFrame:
    """Training examples of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id, example`` (from 0), ``formatted``, and ``loss_start, loss_length``:
    the code points of ``formatted`` to train on (length 0 for the part after the last
    reply). Null roles and texts are empty; turns that repeat a number, or have none, are
    ordered by role and text, those without a number first. Turns without a conversation
    id form one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def part(t: Column) -> Column:
        head = F.concat(F.lit(START), _line(t["role"]), F.lit("\n"))
        written = F.concat(head, escape(t["text"]), F.lit(END), F.lit("\n"))
        return F.struct((t["role"] == "assistant").alias("reply"), F.length(head).alias("opening"), written.alias("written"))

    parts = whole.select("conv_id", F.transform("turns", part).alias("parts"))
    size = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), size), lambda n: F.get("parts", n - 1)["reply"] | (n == size))
    ended = parts.select("conv_id", "parts", F.posexplode(ends).alias("example", "end"))
    last = F.get("parts", F.col("end") - 1)
    before = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("end") - 1), lambda p: p["written"]), "")
    tail = F.lit(len(END) + 1)
    return ended.select(
        "conv_id", "example", before.alias("before"), last.alias("last")
    ).select(
        "conv_id",
        "example",
        F.concat("before", "last.written").alias("formatted"),
        (F.length("before") + F.col("last.opening")).alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.written") - F.col("last.opening") - tail).otherwise(0).alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted example holds, as they were given."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    whole = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(START) + 1), F.length(piece))
        line_end = F.instr(body, F.lit("\n"))
        return F.struct(
            _unline(F.substring(body, F.lit(1), line_end - 1)).alias("role"),
            unescape(F.substring(body, line_end + 1, F.length(body))).alias("text"),
        )

    return F.transform(whole, turn)


def digests(formatted: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from them: one row for each with
    the number and SHA-256 of its turns, length and SHA-256 of all text trained on, in
    order, and the length of all its examples."""
    trained = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    gathered = formatted.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))), lambda x: x["text"]), "").alias("trained"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return gathered.withColumn("turns", read_turns(F.col("longest"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
