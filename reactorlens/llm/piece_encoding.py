"""Encoding text into the pieces of a merge-type SentencePiece model, and back, exactly as the
sentencepiece library does.

Such a model starts from single characters and always joins the two neighbours that make its
best piece, leftmost first. The result is the only division of a text in which no two adjacent
pieces would come out differently if merged anew by themselves. So instead of merging whole
texts, the encoder searches for that division:

1. An Aho-Corasick automaton gives the longest piece that starts at each place.
2. From the left, the longest piece that goes with the one before it is taken. Whether two
   pieces go together is found by merging their characters again, once for each pair.
3. Where none fits, the place is marked in a bitfield as leading nowhere, and the last piece
   is replaced by a shorter one. No place is tried twice, so the time is linear.

Characters without a piece become the pieces of their bytes.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, groupby
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_SPACE = "▁"
#: A worker remembers so many words and pairs of pieces at most, and no stretches longer than this.
REMEMBERED, _LONGEST_REMEMBERED = 300_000, 64


class _Scores(dict):
    """How early each piece is made; what is no piece never is."""

    def __missing__(self, text: str) -> float:
        return -inf


class _Fitting(dict):
    """Whether each piece stays as it is when merged anew after ``left``, found when first asked
    for; an empty ``left`` stands for the beginning."""

    def __init__(self, left: str, coder: PieceCoder):
        super().__init__()
        self.left, self.coder = left, coder

    def __missing__(self, right: str) -> bool:
        parts = self.coder.merged(self.left + right)
        known = self[right] = parts == ([self.left, right] if self.left else [right])
        self.coder.pairs += 1
        return known


class _Pairs(dict):
    """:class:`_Fitting` by left piece."""

    def __init__(self, coder: PieceCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, left: str) -> _Fitting:
        found = self[left] = _Fitting(left, self.coder)
        return found


class PieceCoder(dict):
    """Ids (32-bit numbers, as bytes) by stretch of normalised text, found when first asked for.
    Once half of what may be remembered is new, the older half is forgotten, but for what was
    asked for since. So frequent words stay known.

    ``model`` is the content of a merge-type model file with a piece for every byte.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.library = library = SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        in_bytes = [i for i in range(len(names)) if library.is_byte(i)]
        if len(in_bytes) != 256:
            raise ValueError("the model lacks pieces for single bytes")
        self.byte_ids = {int(names[i][3:-1], 16): i for i in in_bytes}
        special = lambda i: library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i)
        self.ids = {p: i for i, p in enumerate(names) if not special(i)}
        self.scores = _Scores((p, library.get_score(i)) for p, i in self.ids.items())
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:  # a single character is what stands there anyway
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), p[0]) for p in self.ids if len(p) > 1}
        self.after, self.pairs = _Pairs(self), 0
        self.stretches = self._stretches()
        self.surface = [n.replace(_SPACE, " ").encode() for n in names]
        self.surface[library.unk_id()] = library.decode([library.unk_id()]).encode()
        self.controls = {i for i in range(len(names)) if library.is_control(i)}
        self.led_by_space = {i for p, i in self.ids.items() if p[0] == _SPACE}
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])

    def _stretches(self) -> Callable[[str], list[str]]:
        """Texts fall apart where no piece holds the two characters that meet, and each part can be
        encoded alone. Such places are looked for before space signs, and between a letter or digit
        and a sign after it; characters that some piece does join with a sign count as signs."""
        meeting = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if any(other == _SPACE != one for one, other in meeting):
            return re.compile("(?s).+").findall
        joined = re.escape("".join(sorted({one for one, other in meeting if one.isalnum() and not other.isalnum()})))
        letter, sign = rf"[^\W_{joined}]", rf"(?!{_SPACE})[\W_{joined}]"
        return re.compile(f"{_SPACE}*+(?:{letter}++|(?:{sign})++{letter}*+)|{_SPACE}++").findall

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by merging, best piece first."""
        scores, parts = self.scores, list(text)
        joined = [scores[a + b] for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > -inf:
            i = joined.index(best)
            new = parts[i] = parts[i] + parts.pop(i + 1)
            del joined[i]
            if i:
                joined[i - 1] = scores[parts[i - 1] + new]
            if i < len(joined):
                joined[i] = scores[new + parts[i + 1]]
        return parts

    def pieces(self, text: str) -> list[str]:
        """The pieces of a stretch of normalised text; a character may have none and stand for itself."""
        if self.pairs > REMEMBERED:
            self.after, self.pairs = _Pairs(self), 0
        after, longest = self.after, list(text)
        for end, (back, piece) in self.automaton.iter(text):
            longest[end - back] = piece  # ends ascend, so the longest comes last
        failed = None  # the bitfield, once there is anything to mark
        taken, at, piece, size = [""], 0, longest[0], len(text)
        fitting = after[""]
        while True:
            end = at + len(piece)
            if (failed is None or not failed[end >> 3] >> (end & 7) & 1) and fitting[piece]:
                taken.append(piece)
                if end == size:
                    return taken[1:]
                fitting = after[piece]
                at, piece = end, longest[end]
            elif len(piece) > 1:
                piece = self.shorter[piece]
            else:
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= len(piece)
                fitting = after[taken[-1]]

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.pop(stretch, None) or self._found(stretch)
        if len(stretch) <= _LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[stretch] = found
        return found

    def _found(self, stretch: str) -> bytes:
        pieces = self.pieces(stretch)
        try:
            ids = array("i", map(self.ids.__getitem__, pieces))
        except KeyError:  # some characters have no piece
            each = ([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()] for p in pieces)
            ids = array("i", chain.from_iterable(each))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit numbers on common machines."""
        return b"".join(map(self.__getitem__, self.stretches(self.library.normalize(text))))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front. Bytes that make no
        character become U+FFFD, one each."""
        runs = [ids]
        if not self.controls.isdisjoint(ids):  # they have no text, but part the bytes around them
            runs = [list(run) for control, run in groupby(ids, self.controls.__contains__) if not control]
        text = "".join(b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "one_sign_a_byte") for run in runs)
        return text[1:] if runs and runs[0] and runs[0][0] in self.led_by_space else text


codecs.register_error("one_sign_a_byte", lambda e: ("�" * (e.end - e.start), e.end))


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    """This worker's coder, kept between tasks."""
    return PieceCoder(model)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids`` (array<int>), the pieces of every whole ``text`` without begin or
    end signs. A null text is empty and has no pieces; a column ``ids`` of the input is replaced.

    ``model_file`` is read here and sent to the executors.
    """
    model = docs.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(model.value)
        found = [coder.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32))

    # Spark repeats a deterministic function for every column made from its result.
    return docs.withColumn("ids", encode.asNondeterministic()("text"))


def decoded(encodings: DataFrame, model_file: str) -> DataFrame:
    """``encodings`` with ``decoded``: the text that its ``ids`` (array<int>) stand for. Null ids
    give an empty text; a column ``decoded`` of the input is replaced."""
    model = encodings.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(model.value)
        # A list's own as_py makes an object of every number first, which takes longer than decoding.
        return pa.array([coder.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in ids], pa.string())

    return encodings.withColumn("decoded", decode("ids"))
