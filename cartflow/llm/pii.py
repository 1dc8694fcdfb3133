"""Personal data in text, also where it is disguised, with places in the source.

Plain e-mail and IP addresses, payment cards and phone numbers are found in the
text as it stands.  A second search reads the text through transducers that
undo look-alike letters, spelled-out digits and "at"/"dot" disguises.  They keep
the source place of every character, so a find there is a span of the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm import bytetext

KINDS = ["email", "ip", "card", "phone"]
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like a Latin one.  Full-width and
# mathematical letters and digits are undone by Unicode's own rules.
_LOOKALIKE = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι",
    "ABEKMHOPCTXaeopcyxijsdhABEZHIKMNOPTYXoi")
_STRANGE = re.compile(r"[Ͱ-ԯ！-～\U0001d400-\U0001d7ff]")
_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "|".join(_DIGITS)
_SPELLED = re.compile(rf"\b(?:{_DIGIT})(?:[\s,()-]{{1,3}}(?:{_DIGIT}))*\b", re.I)
# Fewer than six spelled digits in a row are ordinary counting, unless they continue a number.
_LONG_RUN = 6
_NUMBER_BEFORE = re.compile(r"(?:[0-9+.]|\bdot|[\[({<]\s?(?:dot|\.)\s?[\])}>])[\s()-]{0,3}\Z", re.I)
_NUMBER_AFTER = re.compile(r"[\s()-]{0,3}(?:[0-9.]|dot\b|[\[({<]\s?(?:dot|\.)\s?[\])}>])", re.I)
_GAP = r"\s{0,3}"
_HIDDEN_DOT = rf"{_GAP}[\[({{<]{_GAP}(?:dot|\.){_GAP}[\])}}>]{_GAP}|\s{{1,3}}dot\s{{1,3}}"
_DIGIT_DOT = re.compile(rf"(?<=[0-9])(?:{_HIDDEN_DOT})(?=[0-9])", re.I)
# A disguised address is read to both sides of each "at" or @: its domain forwards, its name backwards on reversed text.
_AT = re.compile(rf"[\[({{<]{_GAP}(?:at|@){_GAP}[\])}}>]|(?<=\s)at(?=\s)|@", re.I)
_DOT = re.compile(rf"{_HIDDEN_DOT}|\.", re.I)
_DOMAIN_HIDDEN = re.compile(rf"{_GAP}(?P<all>[a-z0-9-]+(?:(?:{_HIDDEN_DOT}|\.)(?P<last>[a-z0-9-]+))+)(?!\w)", re.I)
_TOD = rf"(?:{_GAP}[\])}}>]{_GAP}(?:tod|\.){_GAP}[\[({{<]{_GAP}|\s{{1,3}}tod\s{{1,3}}|\.)"
_NAME_REVERSED = re.compile(rf"{_GAP}(?P<all>[a-z0-9_%+-]+(?:{_TOD}[a-z0-9_%+-]+)*)(?!\w)", re.I)
_NAME_REACH = 256  # characters read backwards; names may have 64
# Ends of domains that aren't common words; only these are believed after an "at" that could be the word.
_TOP_LEVEL = frozenset(
    "com org net edu gov mil int info biz io dev app ai tv ar au br ca ch cl cn cz de dk ee es eu fi fr gr hr hu ie il jp kr lt lu lv "
    "mx nl nz pl pt ro rs ru se si sk tr tw ua uk za".split())


def luhn(digits: str) -> bool:
    """Whether the digits end with the right check digit of a payment card."""
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Starts from each @, so long runs without one cost nothing."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every plain identifier, leftmost first per kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _rewrite(text: str, places: list[int], edits: list[tuple[int, int, str]]) -> tuple[str, list[int]]:
    """Replace parts of the text; each new character keeps a place of the part it stands for."""
    parts, kept, at = [], [], 0
    for start, end, new in edits:
        parts += [text[at:start], new]
        kept += places[at:start] + [places[start]] * len(new)
        at = end
    return "".join([*parts, text[at:]]), kept + places[at:]


def _plain(character: str) -> str:
    plain = unicodedata.normalize("NFKC", character).translate(_LOOKALIKE)
    return plain if len(plain) == 1 and plain.isascii() else character


def _hidden_addresses(text: str) -> list[tuple[int, int, str]]:
    """The disguised marks of e-mail addresses, with the plain ones that they stand for."""
    edits, done = [], 0
    for at in _AT.finditer(text):
        if at.start() < done:
            continue
        domain = _DOMAIN_HIDDEN.match(text, at.end())
        if not domain or domain["last"].isdigit():  # a time, a price or an IP address, not a domain
            continue
        if at[0].lower() == "at" and not (domain["last"].lower() in _TOP_LEVEL and re.search(r"\bdot\b", domain["all"], re.I)):
            continue
        name = _NAME_REVERSED.match(text[max(done, at.start() - _NAME_REACH):at.start()][::-1])
        if not name:
            continue
        first, end = at.start() - name.end("all"), at.start() - name.start("all")
        edits += [(first + m.start(), first + m.end(), ".") for m in _DOT.finditer(text[first:end])]
        edits.append((end, domain.start("all"), "@"))
        begin = domain.start("all")
        edits += [(begin + m.start(), begin + m.end(), ".") for m in _DOT.finditer(domain["all"])]
        done = domain.end()
    return [(a, b, plain) for a, b, plain in edits if text[a:b] != plain]


def normalise(text: str) -> tuple[str, list[int]] | None:
    """The text without disguises and the source place of each character; None if it has none."""
    places = None
    if _STRANGE.search(text):
        plain = _STRANGE.sub(lambda m: _plain(m[0]), text)  # one character for one
        if plain != text:
            text, places = plain, list(range(len(text) + 1))
    edits = []
    for m in _SPELLED.finditer(text):
        digits = "".join(_DIGITS[w.lower()] for w in re.findall(_DIGIT, m[0], re.I))
        if (len(digits) >= _LONG_RUN or _NUMBER_BEFORE.search(text[max(0, m.start() - 10):m.start()])
                or _NUMBER_AFTER.match(text, m.end())):
            edits.append((m.start(), m.end(), digits))
    if edits:
        text, places = _rewrite(text, places or list(range(len(text) + 1)), edits)
    edits = [(m.start(), m.end(), ".") for m in _DIGIT_DOT.finditer(text)]
    if edits:
        text, places = _rewrite(text, places or list(range(len(text) + 1)), edits)
    edits = _hidden_addresses(text)
    if edits:
        text, places = _rewrite(text, places or list(range(len(text) + 1)), edits)
    return (text, places) if places else None


def spans(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, disguised) of all identifiers, by start and kind."""
    plain = identifiers(text)
    found = [(*x, False) for x in plain]
    hidden = normalise(text)
    if hidden:
        clear, places = hidden
        for start, kind, end in identifiers(clear):
            # The end of a replaced part is where the next character starts, without blanks between.
            a, b = places[start], places[end]
            b -= len(text[a:b]) - len(text[a:b].rstrip())
            if all(b <= x or y <= a for x, _, y in plain):
                found.append((a, kind, b, True))
    return sorted(found)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus pii, an array of (kind, start, end, disguised) by start.

    Places count code points and ends are exclusive.  A disguised identifier
    never overlaps a plain one.  Null and empty texts have none; an input
    column named pii is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def run(batch):
        return {"pii": pa.array([[{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in spans(t or "")]
                                 for t in batch.column(text).to_pylist()], kind)}

    return bytetext.map_text(docs, "pii array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>", run)


def listed(found: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(found: Column, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")
