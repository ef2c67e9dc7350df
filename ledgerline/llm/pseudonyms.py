"""Replace personal numbers, addresses and dates by pseudonyms of the same format.

A value found by its pattern and confirmed by its check (checksum, range,
calendar) is a number within the set of all values of its format.  A keyed
Feistel network permutes that set: the pseudonym is again a valid value, differs
for different values, and is the same wherever the value occurs.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.storage import documents

ROUNDS = 8
FIRST_YEAR, YEARS = 1900, 200
#: Groups of four within a card number or an IBAN, which are no phone number.
FOURS = r"(?!(?:\d{1,3}[ -])?(?:\d{4}[ -]){3}\d|(?<=\b\w{4}[ -])\d{4}[ -]\d{4}\b)"
#: A digit of a phone number with the gap before it; the area code may stand in brackets.
DIGIT = r"(?:[ ./-]|[ .-]?\(|\)[ ./-]?)?\d"
PHONES = [
    # From abroad: North America, France and Spain have fixed lengths, others up to 15 digits.
    rf"(?<!\w)\+1(?:{DIGIT}){{10}}(?!\w)",
    rf"(?<!\w)(?:\+|00)3[34](?: ?\(0\))?(?:{DIGIT}){{9}}(?!\w)",
    rf"(?<!\w)(?:\+[1-9]|00(?=4[49]|[1-9]\d{{0,2}}[ ./(-])[1-9])(?:{DIGIT}){{8,14}}(?!\w)",
    # With a leading 0: five pairs, an area code with the number, or no gaps.
    rf"(?<![\w.-]){FOURS}0[1-9](?:(?: \d\d){{4}}|(?:\.\d\d){{4}}|(?:-\d\d){{4}})(?!\w|[.-]\d)",
    rf"(?<![\w.-]){FOURS}(?:\(0[1-9]\d{{0,4}}\) ?|0[1-9]\d{{0,4}}(?: ?[/-] ?|[ .]))\d(?:[ .-]?\d){{4,11}}(?!\w|[.-]\d)",
    r"(?<![\w.-])0[1-9]\d{8,10}(?![\w-]|\.\d)",
    # Spain, and groups as in North America.
    rf"(?<![\w.-]){FOURS}[6-9]\d\d(?:[ .-]\d\d){{3}}(?!\w|[.-]\d)",
    rf"(?<![\w.]){FOURS}(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]\d{{3,4}}[ .-]\d{{2,4}}(?:[ .-]\d{{2,4}})?(?!\w|[.-]\d)",
]
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": (r"(?<![\w./-])(?:\d{4}-\d\d?-\d\d?(?=T\d\d:?\d\d|(?![\w-]))"
             r"|\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-)\d{4}(?![\w/-]|\.\d))"),
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "card": r"(?<![\w.-])(?!00)\d(?:[ -]?\d){12,18}(?!\w|-\d)",
    "phone": "|".join(PHONES),
}
#: Lengths of card numbers by their first two digits, where it isn't 16.
CARD_LENGTHS = {"34": 15, "37": 15, "30": 14, "36": 14, "38": 14}
IBAN_LENGTHS = {country: int(length) for length, countries in (entry.split(":") for entry in (
    "15:NO 16:BE 18:DK,FI,FO,GL,NL,SD,FK 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG "
    "25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HU,LB,NI,PL,SV "
    "29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}
RESULT = "doc_id long, text string, replaced array<struct<kind: string, start: int, end: int>>"


def permute(value: int, size: int, key: bytes, format_name: str) -> int:
    """A keyed one-to-one mapping of the numbers below ``size``.

    Feistel rounds mix the two digits of ``value`` in base ``ceil(sqrt(size))``;
    a result outside the range is mapped again until it is inside.
    """
    base = isqrt(max(size - 1, 0)) + 1
    while True:
        left, right = divmod(value, base)
        for turn in range(ROUNDS):
            mixed = blake2b(f"{format_name}:{size}:{turn}:{right}".encode(), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(mixed, "big")) % base
        value = left * base + right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, symbols: str) -> str:
    """``shape`` with its letters and digits replaced in turn by ``symbols``."""
    rest = iter(symbols)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _symbols(text: str, mapping: Callable[[int, int], int]) -> str:
    """Map ``text``, each character staying a digit, a capital or a small letter."""
    kinds = ["0123456789" if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper()
             else "abcdefghijklmnopqrstuvwxyz" for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds):
        value, size = value * len(kind) + kind.index(c), size * len(kind)
    value, out = mapping(value, size), []
    for kind in reversed(kinds):
        value, digit = divmod(value, len(kind))
        out.append(kind[digit])
    return "".join(reversed(out))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _is_date(year: int, month: int, day: int) -> bool:
    try:
        return FIRST_YEAR <= dt.date(year, month, day).year < FIRST_YEAR + YEARS
    except ValueError:
        return False


def _other_date(text: str, mapping: Callable[[int, int], int]) -> str | None:
    """The pseudonym of a date, written in the same order and with the same signs.

    Month and day may stand in either order if one of them is above 12; else
    slashes mean that the month is first.  Days up to 12 are permuted among
    themselves, and so are later ones.  A pseudonym is therefore read in the
    order of its date, and a date has the same one however it is written.
    """
    sign = next(c for c in text if not c.isdigit())
    parts = text.split(sign)
    orders = [(0, 1, 2)] if len(parts[0]) == 4 else [(2, 0, 1), (2, 1, 0)] if sign == "/" else [(2, 1, 0), (2, 0, 1)]
    for order in orders:
        year, month, day = (int(parts[i]) for i in order)
        if not _is_date(year, month, day):
            continue
        first, days = (1, 12) if day <= 12 else (13, 19)
        place = ((year - FIRST_YEAR) * 12 + month - 1) * days + day - first
        while True:  # a 30 February is mapped again
            place = mapping(place, YEARS * 12 * days)
            months, day = divmod(place, days)
            new = months // 12 + FIRST_YEAR, months % 12 + 1, day + first
            if _is_date(*new):
                break
        width = min(map(len, parts))
        written = dict(zip(order, new))
        return sign.join(f"{written[i]:0{width}d}" for i in range(3))
    return None


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of ``text``, or None if it isn't a valid value of its kind."""
    plain = "".join(c for c in text if c.isalnum())
    def mapping(value: int, size: int) -> int:
        return permute(value, size, key, kind)

    if kind == "email":
        name, domain = text.split("@")
        return _refill(name, _symbols("".join(c for c in name if c.isalnum()), mapping)) + "@" + domain
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1]:
            return None
        body = _symbols(plain[:-1], mapping)
        return _refill(text, body + luhn_digit(body))
    if kind == "iban":
        if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = _symbols(plain[4:], mapping)
        return _refill(text, plain[:2] + _iban_check(plain[:2], account) + account)
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, mapping(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))
    if kind == "date":
        return _other_date(text, mapping)
    if not 9 <= len(plain) <= 15:
        return None
    # The country code and a leading 0 stay; after such a 0, no other 0 follows.
    country = re.match(r"(?:(?:\+|00)\d{1,3}(?=[ ./(-]))?(?: ?\(0\))?", text)[0]
    fixed = "".join(c for c in country if c.isdigit())
    if not country and re.match(r"\(?0[1-9]", text):
        least = 10 ** (len(plain) - 2)
        return _refill(text, f"0{least + mapping(int(plain) - least, 9 * least)}")
    return _refill(text, fixed + _symbols(plain[len(fixed):], mapping))


def _readings(text: str, start: int, first: str) -> Iterator[tuple[str, int]]:
    """``(kind, end)`` of the values that may begin at ``start``, the likeliest first.

    ``first`` is the first kind whose pattern matches there.  Patterns take in
    short numbers and capitals that follow a card number or an IBAN, so these
    are also read up to each earlier gap, and first of all at their usual length.
    """
    kinds = list(PATTERNS)
    for kind in kinds[kinds.index(first):]:
        match = re.compile(PATTERNS[kind], re.ASCII).match(text, start)
        if not match:
            continue
        if kind not in ("card", "iban"):
            yield kind, match.end()
            continue
        ends, length = {}, 0
        for i in range(start, match.end()):
            length += text[i].isalnum()
            if i + 1 == match.end() or text[i].isalnum() and not text[i + 1].isalnum():
                ends[length] = i + 1
        usual = IBAN_LENGTHS.get(text[start:start + 2]) if kind == "iban" else CARD_LENGTHS.get(text[start:start + 2], 16)
        for length in sorted(ends, key=lambda n: (n != usual, -n)):
            if length >= (13 if kind == "card" else 12):
                yield kind, ends[length]


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``(doc_id, text, replaced)``: the text with pseudonyms, and what they replace.

    ``replaced`` has the kind, start and end (exclusive) of each value in the
    original text, in code points.  Values that fail their check stay.
    Formats that share a length (as phone numbers with and without spaces)
    keep their links, since only letters and digits are permuted.  A null
    text stays null.
    """
    search = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()), re.ASCII)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(100_000)(lambda kind, text: pseudonym(kind, text, key))
        hint = re.compile(rb"[0-9@]").search

        def renamed(text: bytes | None) -> tuple[bytes | None, list[dict]]:
            if text is None or not hint(text):
                return text, []
            whole, spans, parts, at = text.decode("utf-8", "replace"), [], [], 0
            match = search.search(whole)
            while match:
                start, after = match.start(), match.start() + 1
                for kind, end in _readings(whole, start, match.lastgroup):
                    new = known(kind, whole[start:end])
                    if new is not None:
                        spans.append({"kind": kind, "start": start, "end": end})
                        parts += [whole[at:start], new]
                        at = after = end
                        break
                match = search.search(whole, after)
            return "".join([*parts, whole[at:]]).encode("utf-8"), spans

        for rows, texts in text_slices(batches):
            done = [renamed(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array([t for t, _ in done], pa.binary()).cast(pa.string()),
                pa.array([s for _, s in done], pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "text", "replaced"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(replace, RESULT)


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with personal values replaced.

    The key is the setting ``spark.ledgerline.pseudonymKey``; without it, a new
    key links values within this run only.
    """
    key = spark.conf.get("spark.ledgerline.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymize(documents(spark, data_dir), key.encode()[:64])
