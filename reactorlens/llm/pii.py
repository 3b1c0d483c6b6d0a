"""Finding personal data in text, also where it is disguised, at exact source positions.

Four kinds are found: e-mail addresses, IPv4 addresses, payment card numbers (Luhn-checked)
and international phone numbers. Each text is searched twice:

1. As it is, with the plain pattern of each kind.
2. Deobfuscated: look-alike letters and digits become ASCII, digits spelled in English,
   German, French or Spanish become digits, and written-out ``at`` and ``dot`` become signs.
   Every character of the result knows which source characters it came from, so what is
   found there maps back to the source.

Plain findings always stay; a finding of the second search counts if it overlaps none.
Positions are code points, the end exclusive. A null text is empty.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.llm.top_level_domains import TOP_LEVEL_DOMAINS

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL = r"[A-Za-z0-9._%+-]++"
_DOMAIN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_LOCAL + _DOMAIN)
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL + _DOMAIN)
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    # A match starts where a run of name characters does, or right after the match before.
    at = text.find("@")
    end = 0
    while at >= 0:
        match = _EMAIL_HERE.match(text, end) or _EMAIL.search(text, end)
        if not match:
            return
        end = match.end()
        yield "email", match.start(), end
        at = text.find("@", end)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Findings of the plain patterns, leftmost first and not overlapping within a kind. A
    match that fails its check is passed over whole."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m.groups()))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


#: Letters and signs that look like ASCII ones: Cyrillic, Greek, and other forms.
_LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O", "Τ": "T",
    "ı": "i", "İ": "I", "ſ": "s", "\u212a": "K",
    "․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "−": "-", "\u00a0": " ", "\u2009": " ", "\u202f": " ",
}
#: Full-width forms of the printable ASCII characters, and Arabic-Indic digits.
_FOLD = str.maketrans(_LOOK_ALIKES | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | {chr(0x660 + d): str(d) for d in range(10)})


def _one_of(words: Iterable[str]) -> str:
    """A pattern of any of ``words`` that tries a shared beginning only once."""
    heads: dict[str, list[str]] = {}
    for word in words:
        heads.setdefault(word[:1], []).append(word[1:])
    parts = [head + _one_of(rest) for head, rest in heads.items() if head]
    return f"(?:{'|'.join(parts)}){'?' if '' in heads else ''}" if parts else ""


_DIGITS = {w: str(d) for d, words in enumerate((
    "zero oh null zéro cero", "one eins un uno", "two zwei zwo deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf fuenf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve",
)) for w in words.split()}
_DIGIT = rf"(?:{_one_of(_DIGITS)}|[0-9]++)\b"
_DOT = "(?:dot|punto|punkt|point)"
#: For lower-cased text.
_SPELLED = re.compile(rf"\b{_DIGIT}(?:(?:[ -]+| {_DOT} ){_DIGIT})+")
#: A spelled digit, with the space up to a next one.
_SPELLED_DIGIT = re.compile(rf"\b({_one_of(_DIGITS)})\b(?:[ -]+(?={_DIGIT}))?")
_NUMBER_DOT = re.compile(rf"(?<=[0-9]) {_DOT} (?=[0-9])", re.I)
_SIGN = {"at": "@", "dot": ".", "punkt": ".", "point": ".", "punto": ".", "arroba": "@", "plus": "+"}
#: A bracketed word counts alone; bare ones only in the form name at host dot ending, with a
#: top-level domain as the ending.
_BRACKETED = re.compile(r"(?<!\s)\s*+[\[({<]\s*(at|dot|@|\.|punkt|point|punto|arroba)\s*[\])}>]\s*", re.I)
_NAME, _LABEL, _BARE_DOT = "[A-Za-z0-9._%+-]++", "[A-Za-z0-9-]++", "(?: dot | punto | punkt )"
#: No host is an article (look at the dot in the middle), and a capital after a full stop
#: starts a sentence (we met at noon.It rained).
_BARE = re.compile(
    rf"(?<![A-Za-z0-9._%+-])(?<! dot )(?<! punto )(?<! punkt )({_NAME}(?:{_BARE_DOT}{_NAME})*+)(?: at | arroba |@)(?!(?:the|an?|this|that|each|every) )"
    rf"{_LABEL}(?:(?:{_BARE_DOT}|\.){_LABEL})*(?:{_BARE_DOT}|\.(?!(?-i:[A-Z][a-z]))){_one_of(sorted(TOP_LEVEL_DOMAINS))}(?![A-Za-z0-9-])", re.I)
#: What announces an address right before it. Without such a cue, a bare ``at`` before a host with
#: a literal dot is taken for prose (an engineer at host.com), unless the name looks like a mailbox.
_CUE = re.compile(
    r"(?:mails?|write|contact|reach|address|adresse|schreib\w*|kontakt\w*|contact\w*|correo|courriel|escrib\w*|écri\w+)"
    r"(?: (?:to|me|is|an|à|a|ist|est|es))?:? \Z", re.I)
_MAILBOX = re.compile(r"(?=.*[A-Za-z]).*[0-9._+]")
#: Words before ``at`` that lead to a web site (contact us at host.com) and are no mailbox.
_LEADS_TO_SITE = frozenset("""
    us me him her it them you one this that these those here there and or is are was were be been am not only also now today
    available found find look looking looked see seen visit visited online site sites website websites page pages web blog shop store
    more information info details read reading buy bought order ordered sold published posted hosted listed located live work works
    worked working directly free out up back over again s shopping download downloaded downloads register registered
""".split())
_WRITTEN_DOT = re.compile(_BARE_DOT, re.I)
_BARE_SIGN = re.compile(r" (at|arroba|dot|punto|punkt) ", re.I)
_PLUS = re.compile(r"\bplus (?=[0-9])", re.I)
_HINT = re.compile(r"[\[({<]\s*(?:at|dot|@|\.|punkt|point|punto|arroba)\s*[\])}>]| (?:dot|punto|punkt|point) | (?:at|arroba) [A-Za-z0-9-]++\.|\bplus [0-9]", re.I)


class _Mapped:
    """A text and, for each of its characters, the source characters it came from."""

    def __init__(self, text: str):
        self.text = text
        #: Starts in ``text`` of its stretches, with the source's start; a stretch is copied
        #: (True) or stands as a whole for its source characters.
        self.starts, self.pieces = [0], [(0, len(text), True)]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._at(start)[0], self._at(end - 1)[1]

    def _at(self, place: int) -> tuple[int, int]:
        i = bisect_right(self.starts, place) - 1
        begin, stop, copied = self.pieces[i]
        return (begin + place - self.starts[i], begin + place - self.starts[i] + 1) if copied else (begin, stop)

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Put texts in the place of stretches (start, end, text), in order, not overlapping."""
        if not edits:
            return
        text, starts, pieces, size, done = [], [], [], 0, 0

        def add(part: str, source: tuple[int, int], copied: bool) -> None:
            nonlocal size
            if part:
                text.append(part), starts.append(size), pieces.append((*source, copied))
                size += len(part)

        def copy(start: int, end: int) -> None:
            while start < end:
                i = bisect_right(self.starts, start) - 1
                stop = min(end, self.starts[i + 1] if i + 1 < len(self.starts) else len(self.text))
                copied = self.pieces[i][2]
                add(self.text[start:stop], self.source(start, stop) if copied else self.pieces[i][:2], copied)
                start = stop

        for start, end, new in edits:
            copy(done, start)
            add(new, self.source(start, end), False)
            done = end
        copy(done, len(self.text))
        self.text, self.starts, self.pieces = "".join(text), starts or [0], pieces or [(0, 0, True)]


def _is_address(bare: re.Match) -> bool:
    """Whether a match of ``_BARE`` names a mailbox; one with a written dot always does."""
    if "@" in bare[0] or _WRITTEN_DOT.search(bare[0]):
        return True
    if bare[1].lower() in _LEADS_TO_SITE:
        return False
    return bool(_MAILBOX.match(bare[1]) or _CUE.search(bare.string[max(0, bare.start() - 30) : bare.start()]))


def deobfuscate(text: str) -> _Mapped:
    """``text`` with look-alikes, spelled digits and at/dot disguises undone."""
    mapped = _Mapped(text if text.isascii() else text.translate(_FOLD))
    mapped.rewrite([
        (m.start() + d.start(), m.start() + d.end(), _DIGITS[d[1]])
        for m in _SPELLED.finditer(mapped.text.lower()) for d in _SPELLED_DIGIT.finditer(m[0])
    ])
    if _HINT.search(mapped.text):
        mapped.rewrite([(*m.span(), _SIGN.get(m[1].lower(), m[1])) for m in _BRACKETED.finditer(mapped.text)])
        mapped.rewrite([
            (m.start() + s.start(), m.start() + s.end(), _SIGN[s[1].lower()])
            for m in _BARE.finditer(mapped.text) if _is_address(m) for s in _BARE_SIGN.finditer(m[0])
        ])
        mapped.rewrite([(*m.span(), ".") for m in _NUMBER_DOT.finditer(mapped.text)])
        mapped.rewrite([(*m.span(), "+") for m in _PLUS.finditer(mapped.text)])
    return mapped


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain findings, and all findings, each by start, then kind."""
    order = lambda s: (s[1], KINDS.index(s[0]))
    plain = sorted(plain_spans(text), key=order)
    mapped = deobfuscate(text)
    if mapped.text == text:
        return plain, plain
    found = [(kind, *mapped.source(start, end)) for kind, start, end in plain_spans(mapped.text)]
    starts, reached = [p[1] for p in plain], [0, *accumulate((p[2] for p in plain), max)]
    new = [s for s in found if reached[bisect_left(starts, s[2])] <= s[1]]
    return plain, sorted(plain + new, key=order)


def redact(text: str) -> str:
    """``text`` with each finding replaced by its kind in brackets. Of findings that overlap,
    the first to start names the stretch they cover together."""
    out, done, stretch = [], 0, None
    for kind, start, end in [*all_spans(text)[1], ("", len(text) + 1, len(text) + 1)]:
        if stretch and start < stretch[2]:
            stretch = (stretch[0], stretch[1], max(stretch[2], end))
            continue
        if stretch:
            out += [text[done : stretch[1]], f"[{stretch[0].upper()}]"]
            done = stretch[2]
        stretch = (kind, start, end)
    return "".join([*out, text[done:]])


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``plain_spans`` and ``spans``: arrays of (kind, start, end) of every
    whole text, by start, then in the order of KINDS."""

    @F.pandas_udf(f"struct<plain: {_SPANS}, found: {_SPANS}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        both = [all_spans(t or "") for t in texts]
        as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        return pd.DataFrame({"plain": [as_rows(p) for p, _ in both], "found": [as_rows(f) for _, f in both]})

    found = find("text")
    return docs.select("*", found.alias("_found")).withColumns({"plain_spans": F.col("_found.plain"), "spans": F.col("_found.found")}).drop("_found")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact(t))

    return docs.withColumn("text", clean("text"))
