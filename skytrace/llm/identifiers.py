"""Finding e-mail addresses, IP addresses, card and phone numbers, also disguised ones.

Each text is searched as it is, and again after rewriting steps that undo disguises: characters
that only look like Latin letters or digits, digits written as words, and "at" and "dot" put for
the signs. Each step records what it replaced, so a span found in the rewritten text leads back
to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
NAME_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters with the Latin letters they look like.
LOOKALIKES = dict(zip("авеорсухіјѕԁһАВЕКМНОРСТХІЈЅοναρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abeopcyxijsdhABEKMHOPCTXIJSovapikABEZHIKMNOPTYX"))
#: Characters that show nothing, and others that stand for ASCII signs.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
SIGNS = (dict.fromkeys("\u2010\u2011\u2012\u2013\u2014\u2212", "-") | dict.fromkeys("\u00a0\u2007\u2009\u202f", " ")
         | dict.fromkeys("\u2024\u3002", "."))
STRANGE = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}{''.join(SIGNS)}\uff01-\uff5e\U0001d400-\U0001d7ff]|(?![0-9])\\d")

#: Names of the digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = ("zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
               "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
DIGITS = {name: str(digit) for names in DIGIT_NAMES for digit, name in enumerate(names.split())}
DIGIT = f"(?:{'|'.join(sorted(DIGITS, key=len, reverse=True))})"
RUN = rf"{DIGIT}(?:[ ,-]+{DIGIT})"
SPELLED = re.compile(rf"(?:\b(plus)[ -]+)?\b(?:{RUN}{{2,}}+|(?<=dot ){RUN}*+|{RUN}*+(?= dot ))\b", re.IGNORECASE)
#: Two names in a row, without which a text holds no spelled number; spelling out both cases makes the search fast.
CASED = "|".join("".join(f"[{c}{c.upper()}]" for c in name) for name in DIGITS)
TWO_DIGITS = re.compile(rf"(?:{CASED})[ ,-]+(?:{CASED})\b")

#: Words for the signs in the same languages, and endings that a domain without brackets must have.
AT, DOT = "(?:at|arroba|arobase)", r"(?:dot|punkt|punto|point(?! de\b))"
ENDINGS = "(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|at|ch)"
OPEN, CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
DISGUISED = re.compile(
    rf"{OPEN}(?:(?P<at>{AT}|@)|{DOT}|\.){CLOSE}"
    rf"|[ ](?P<word_at>{AT})[ ](?=[a-z0-9-]+(?:(?:\.|[ ]{DOT}[ ])[a-z0-9-]+)*?(?:\.|[ ]{DOT}[ ]){ENDINGS}\b)"
    rf"|(?<=[a-z0-9])[ ]{DOT}[ ](?=[a-z0-9-]+(?:[ ]{DOT}[ ]|\.)|{ENDINGS}\b|[0-9])", re.IGNORECASE)


SIGN_WORD = re.compile(r"[ \[({<](?:[Aa][Tt]|[Aa][Rr][Rr]?[Oo][Bb][Aa]|[Dd][Oo][Tt]|[Pp][UuOo][IiNn][NnKkTt]|[@.][ \])}>])")


class Rewriting:
    """A rewritten text that knows which source characters each part of it came from."""

    def __init__(self, text: str, pattern: re.Pattern, put: Callable[[re.Match], str]) -> None:
        parts, self.places, self.sources, read, written = [], [0], [(0, 0)], 0, 0
        for found in pattern.finditer(text):
            new = put(found)
            if new == found[0]:
                continue
            written += found.start() - read
            parts += [text[read:found.start()], new]
            # The piece put in leads back to all that it replaced, what follows to itself.
            self.places += [written, written + len(new)]
            self.sources += [(found.start(), found.end()), (found.end(), 0)]
            read, written = found.end(), written + len(new)
        self.changed = len(parts) > 0
        self.text = "".join([*parts, text[read:]]) if parts else text

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span of a span of the rewritten text."""
        return self._piece(start)[0], self._piece(end - 1)[1]

    def _piece(self, place: int) -> tuple[int, int]:
        k = bisect_right(self.places, place) - 1
        first, last = self.sources[k]
        if last:
            return first, last
        at = first + place - self.places[k]
        return at, at + 1


def plain_character(found: re.Match) -> str:
    c = found[0]
    if c in INVISIBLE:
        return ""
    if (digit := unicodedata.digit(c, None)) is not None:
        return str(digit)
    return LOOKALIKES.get(c) or SIGNS.get(c) or unicodedata.normalize("NFKC", c)


def spelled_digits(found: re.Match) -> str:
    names = re.findall(DIGIT, found[0].lower())
    return ("+" if found[1] else "") + "".join(DIGITS[name] for name in names)


def sign(found: re.Match) -> str:
    return "@" if found["at"] or found["word_at"] else "."


#: Rewriting steps: a quick test of whether a step has work, what it replaces, and with what.
STEPS = ((STRANGE, STRANGE, plain_character), (TWO_DIGITS, SPELLED, spelled_digits), (SIGN_WORD, DISGUISED, sign))


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for from each @, so that long runs of letters cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in NAME_CHARACTERS:
            start -= 1
        found = MAIL_DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind and span of every identifier that stands in a text undisguised."""
    for start, end in mail_spans(text):
        yield "email", start, end
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *found.span()
    for found in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            yield "phone", *found.span()


def all_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Identifiers in a text, and disguised ones that overlap none of the same kind."""
    spans = [(*found, False) for found in identifiers(text)]
    done, now = [], text
    for hint, pattern, put in STEPS:
        if hint.search(now) and (step := Rewriting(now, pattern, put)).changed:
            done.append(step)
            now = step.text
    if done:
        taken = {kind: sorted(s[1:3] for s in spans if s[0] == kind) for kind in KINDS}
        for kind, first, last in identifiers(now):
            start, end = first, last
            for step in reversed(done):
                start, end = step.source(start, end)
            k = bisect_right(taken[kind], (end, -1))
            if text[start:end] != now[first:last] and not (k and taken[kind][k - 1][1] > start):
                spans.append((kind, start, end, True))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, ``id`` and ``spans`` (kind, start, end, disguised), by kind and start.

    Places count Unicode code points, the end is exclusive. Texts are searched whole, one after
    the other. Null and empty texts have no spans; repeated rows and null ids are rows like
    others; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    fields = [shape.value_type.field(k).name for k in range(4)]

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(fields, s)) for s in all_spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, shape)], ["id", "spans"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(found, f"id {kind}, spans {SPANS}")
