"""Find personal data in texts by expanding anchors.

One Aho-Corasick pass finds the few characters and words that personal data
cannot do without: at-signs, plus signs, digits, URL schemes, and cues such as
"iban" or "password". A parser for the anchor's kind expands it to both sides and checks
what it finds: address parts, digit counts, check digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import load

#: Kinds with an exact form, in the order in which spans with the same start are listed.
FORMS = ("email", "ip", "card", "phone")
#: Kinds that a scheme or a cue word announces.
ANNOUNCED = ("login", "iban", "account", "secret")
KINDS = FORMS + ANNOUNCED
#: Words before a value, and the kind of that value.
CUES = {"iban": "iban", "account": "account", "acct": "account", "konto": "account", "cuenta": "account", "compte": "account",
        "password": "secret", "passwd": "secret", "secret": "secret", "token": "secret", "api_key": "secret", "apikey": "secret"}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats: none of these can match less and still go on, so no text makes them try again.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_RUN = re.compile(r"[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,15}\Z")
_LOGIN = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++@")
_IBAN = re.compile(r"[\s:#.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:\s(?:number|no|nr|num))?[\s:#.]{1,3}([0-9](?:[ -]?[0-9]){5,19})(?![0-9])", re.I)
_SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([^\s"']{8,})""")

Span = tuple[int, int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _byte(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


class _Finder:
    """The parsers over one text. ``free`` is where each kind may begin again: matches of a
    kind don't overlap, and one that fails its check still takes its place."""

    def __init__(self, text: str) -> None:
        self.text, self.free, self.found = text, dict.fromkeys(KINDS, 0), []

    def take(self, kind: str, start: int, end: int, good: bool) -> None:
        self.free[kind] = end
        if good:
            self.found.append((start, KINDS.index(kind), end))

    def at_sign(self, at: int) -> None:
        before = self.text[self.free["email"]:at]
        size = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(self.text, at + 1) if size else None
        if domain:
            self.take("email", at - size, domain.end(), True)
        else:
            self.free["email"] = max(self.free["email"], at + 1)

    def plus(self, at: int) -> None:
        if at >= self.free["phone"] and (match := _PHONE.match(self.text, at)):
            self.take("phone", at, match.end(), 10 <= len(_digits(match[0])) <= 15)

    def digit(self, at: int) -> None:
        if at >= self.free["card"] and (match := _CARD.match(self.text, at)):
            short = match.end() - at <= 37 and 14 <= len(digits := _digits(match[0])) <= 19
            self.take("card", at, match.end(), short and passes_luhn(digits))
        if at >= self.free["ip"]:
            if match := _IP.match(self.text, at):
                self.take("ip", at, match.end(), all(map(_byte, match[0].split("."))))
            else:
                self.free["ip"] = _RUN.match(self.text, at).end()

    def scheme(self, at: int) -> None:
        name = _SCHEME.search(self.text[max(self.free["login"], at - 16):at])
        if name and (match := _LOGIN.match(self.text, at + 3)):
            self.take("login", at - len(name[0]), match.end(), True)

    def cue(self, at: int, kind: str, pattern: re.Pattern) -> None:
        if at >= self.free[kind] and (match := pattern.match(self.text, at)):
            start, end = match.span(1)
            if kind == "iban":  # the next word may look like one more group
                ends = [end, *(i for i in range(end - 1, start + 14, -1) if self.text[i] == " ")]
                end = next((e for e in ends if passes_mod97(self.text[start:e])), 0)
            self.take(kind, start, end or match.end(), end > 0 and (kind != "secret" or any(map(str.isdigit, match[1]))))


@cache
def _anchors():
    """The automaton; each anchor comes with what to call and where, counted from its last character."""
    import ahocorasick

    found = ahocorasick.Automaton()
    patterns = {"iban": _IBAN, "account": _ACCOUNT, "secret": _SECRET}
    for cue, kind in CUES.items():
        for word in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(word, (1, lambda finder, at, kind=kind: finder.cue(at, kind, patterns[kind])))
    for digit in "0123456789":
        found.add_word(digit, (0, _Finder.digit))
    for word, shift, parse in (("@", 0, _Finder.at_sign), ("+", 0, _Finder.plus), ("://", -2, _Finder.scheme)):
        found.add_word(word, (shift, parse))
    found.make_automaton()
    return found


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of all personal data in a text, by start, then kind."""
    finder = _Finder(text or "")
    parse: Callable[[_Finder, int], None]
    for last, (shift, parse) in _anchors().iter(finder.text):
        parse(finder, last + shift)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(finder.found)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text: ``doc_id`` and ``spans``, an array of ``kind``
    (of ``KINDS``), ``start`` and ``end`` in characters, by start, then kind.

    E-mail addresses, IPv4 addresses, card numbers (by their check digit) and
    international phone numbers are found wherever they stand. Logins in URLs,
    IBANs (by their check digits), account numbers and secrets are found after their scheme or
    cue word. One row per row of ``docs``, repeated rows included. A null
    or empty text has no spans. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return rows.mapInArrow(find, f"doc_id {rows.dtypes[0][1]}, spans array<struct<kind string, start int, end int>>")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the kinds with an exact form, a digest of their spans, and all spans."""
    found = find_personal_data(load(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    exact = F.filter("spans", lambda s: s["kind"].isin(*FORMS))
    return found.select("doc_id", *map(count, FORMS), F.sha2(listed(exact), 256).alias("base_sha256"), listed("spans").alias("spans"))
