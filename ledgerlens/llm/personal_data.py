"""Personal data in texts: addresses, card, phone and account numbers, and secrets.

Regular expressions propose spans and validators confirm them: Luhn's checksum
for cards, mod 97 for accounts, value ranges for IP addresses, digit counts for
phones.  Kinds without a proof of their own need support from words nearby: local
phone numbers, and secrets such as access tokens, which only look random.
Every pattern takes time in proportion to the text's length, also on endless
runs of digits or letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "secret")
#: Spans below this score are dropped.
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40
#: Bits a character that a string must carry to look random; words repeat their letters more.
RANDOM_BITS = 3.0

# A match can only begin where a run of its first characters begins: from later
# in the run the same continuation would follow.  LOCAL_HERE is for the one
# other place, the end of the previous match.
_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL, EMAIL_HERE = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL), re.compile(_EMAIL)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: Characters of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
#: The account number at a start, by length; without one, all that could belong to it.
IBANS = {length: re.compile(f"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for length in IBAN_LENGTHS.values()}
IBANS[None] = re.compile("[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9.-])")
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}")
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write|kontakt|correo|courriel)"),
    "ip": re.compile(r"(?i)\b(ip|address|host|server)\b"),
    "card": re.compile(r"(?i)\b(card|visa|credit|debit|karte|tarjeta|carte)"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax|telefon|móvil|téléphone)"),
    "iban": re.compile(r"(?i)\b(iban|account|bank|konto|cuenta|compte)"),
    "local_phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax|telefon|móvil|téléphone)"),
    "secret": re.compile(r"(?i)(token|secret|passw|api.?key|access.?key|private.?key|credential|bearer|\bauth)"),
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def looks_random(string: str) -> bool:
    """Letters and digits mixed, with many different characters for the length."""
    n = len(string)
    bits = -sum(c / n * log2(c / n) for c in Counter(string).values())
    return bits >= RANDOM_BITS and any(c.isdigit() for c in string) and any(c.isalpha() for c in string)


def _digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _emails(text: str) -> Iterator[re.Match]:
    at = text.find("@")
    match = EMAIL.search(text) if at >= 0 else None
    while match:
        yield match
        match = EMAIL_HERE.match(text, match.end()) or EMAIL.search(text, match.end())


def _accounts(text: str) -> Iterator[re.Match]:
    """Account numbers of their country's length, whatever words follow."""
    start = IBAN_START.search(text)
    while start:
        match = IBANS[IBAN_LENGTHS.get(start[0][:2])].match(text, start.start())
        fits = match and mod97(match[0].replace(" ", ""))
        if fits:
            yield match
        start = IBAN_START.search(text, (match if fits else start).end())


def _proposals(text: str) -> Iterator[tuple[str, re.Match, float]]:
    """Confirmed matches by kind and start, with the score of their own proof."""
    for m in _emails(text):
        yield "email", m, 0.9
    for m in IP.finditer(text):
        # Leading zeros go first: Python refuses to convert very long numbers.
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", m, 0.7
    for m in CARD.finditer(text):
        if 16 <= len(m[0]) and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", m, 0.9
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", m, 0.7
    for m in _accounts(text):
        yield "iban", m, 0.9
    for m in LOCAL_PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 12:
            yield "local_phone", m, 0.4
    for m in SECRET.finditer(text):
        if looks_random(m[0]):
            yield "secret", m, 0.4


def spans_in(text: str) -> list[dict]:
    """Spans of one text with scores; words up to ``CONTEXT_CHARS`` before a
    span add 0.3.  Positions are code points, ends exclusive."""
    found = []
    for kind, m, score in _proposals(text):
        near = CONTEXT[kind].search(text, max(0, m.start() - CONTEXT_CHARS), m.start())
        if (score := min(1.0, score + 0.3 * bool(near))) >= LEAST_SCORE:
            found.append({"kind": kind, "start": m.start(), "end": m.end(), "score": score})
    return found


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``spans``, an array of kind, start,
    end and score in the order of ``KINDS``, then by start.  Null and empty
    texts have none."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [spans_in(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=[key, "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(per_batch, f"`{key}` {kind}, spans array<struct<kind: string, start: bigint, end: bigint, score: double>>")
