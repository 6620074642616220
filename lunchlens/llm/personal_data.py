"""Personal data in text: patterns propose spans, checksums confirm them, context weighs them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunchlens.llm.text import schema_with

KINDS = ["email", "ip", "card", "phone", "iban", "key", "secret", "local_phone", "birth_date", "identity"]  # in the order that breaks ties
CERTAIN = KINDS[:4]  # found by form and checksum alone, whatever surrounds them

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are taken whole or not at all, so that a long run is read only once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")  # and what follows it
_GROUP_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
_KEY = re.compile(r"(?<![A-Za-z0-9])A(?:KIA|SIA)[A-Z0-9]{16}(?![A-Za-z0-9])")
_SECRET = re.compile(r"""(?i:password|passwd|secret|token|api[_-]?key)["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9+/_.-]{8,})""")
# Forms that many harmless texts have too. They count only near a word that tells what they are.
_WEAK = {
    "local_phone": re.compile(r"(?<![\w+./-])\(?0[0-9]{1,4}\)?[ ./-]?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,3}(?![\w/-])"),
    "birth_date": re.compile(r"(?<![\w./-])(?:[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![\w/-])"),
    "identity": re.compile(r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9})(?![\w-])"),
}

#: How long account numbers are by country. Those of other countries end where their check digits are right.
IBAN_LENGTHS = {
    c[:2]: int(c[2:])
    for c in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 "
        "KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
    ).split()
}

#: Words near a span that make it likelier, and how much each found kind of span weighs by itself.
CONTEXT = {
    "email": (0.9, ("mail", "contact", "write")),
    "ip": (0.7, ("ip", "address", "server", "host")),
    "card": (0.8, ("card", "visa", "credit", "payment")),
    "phone": (0.7, ("phone", "call", "tel", "mobile")),
    "iban": (0.8, ("iban", "account", "bank")),
    "key": (0.8, ("key", "access", "aws")),
    "secret": (0.6, ("login", "credentials", "config")),  # the word before it is part of its form
    "local_phone": (0.4, ("phone", "telephone", "tel", "call", "mobile", "puhelin", "telefon")),
    "birth_date": (0.4, ("born", "birth", "birthday", "dob", "syntynyt", "geboren")),
    "identity": (0.4, ("passport", "ssn", "social security", "identity", "licence", "license")),
}
_NEAR = {kind: re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE) for kind, (_, words) in CONTEXT.items()}
CONTEXT_WEIGHT = 0.2
CONTEXT_CHARACTERS = 40
MIN_SCORE = 0.5  # of a span that isn't certain


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers: the longest run of whole groups whose check digits are right."""
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() < done:
            continue
        ends = [e.start() for e in _GROUP_END.finditer(text, m.start(), m.end(1) + 1) if e.start() <= m.end(1)]
        for end in reversed(ends):
            number = text[m.start() : end].replace(" ", "")
            if len(number) == IBAN_LENGTHS.get(number[:2], max(15, len(number))) and mod97(number):
                done = end
                yield m.start(), end
                break


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of all kinds that pass their checks, still without their context. Spans of one kind don't overlap."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for span in _ibans(text):
        yield "iban", *span
    for m in _KEY.finditer(text):
        yield "key", *m.span()
    for m in _SECRET.finditer(text):
        if any(c.isdigit() for c in m[1]):
            yield "secret", *m.span(1)
    for kind, form in _WEAK.items():
        for m in form.finditer(text):
            yield kind, *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all spans, by start and then kind. Positions count characters."""
    found = []
    for kind, start, end in proposals(text):
        near = _NEAR[kind].search(text, max(0, start - CONTEXT_CHARACTERS), start)
        score = min(1.0, CONTEXT[kind][0] + CONTEXT_WEIGHT * (near is not None))
        if kind in CERTAIN or score >= MIN_SCORE:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``spans``, in place of a column of that name.

    ``spans`` is an array of ``kind``, ``start``, ``end`` (exclusive) and ``score``, in order of start and
    kind. Missing and empty texts have none. Rows are judged alone, so repeated ones have the same spans. A text is held by one task.
    """
    docs = docs.drop("spans").withColumn("text", F.col("text").cast("string"))
    spans = "spans array<struct<`kind`:string,`start`:int,`end`:int,`score`:double>>"
    return docs.mapInArrow(_find, schema_with(docs.drop("text"), spans))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        keep = [name for name in batch.schema.names if name != "text"]
        spans = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t or "")] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(spans, kind)], [*keep, "spans"])


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
