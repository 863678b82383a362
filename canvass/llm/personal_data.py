"""Find and mask personal data in texts.

One pass of an Aho-Corasick automaton finds anchors: at-signs, digits, plus
signs, schemes and words that announce a secret or an account. A small parser
for each kind then expands an anchor to its exact boundaries and validates it.

Kinds, in the order in which their spans are listed:

- ``email``: local part, ``@``, domain with at least one dot.
- ``ip``: four numbers of at most 255, joined by dots.
- ``card``: 13 to 19 digits, single blanks or hyphens between, valid by Luhn.
- ``phone``: ``+`` and 9 to 15 digits with usual separators.
- ``secret``: the value after a cue such as ``token =`` or ``password:``.
- ``login``: user and password in an address such as ``https://user:word@host``.
- ``iban``: an international account number with valid check digits.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.arrow import slices, texts, with_column
from canvass.session import table_path

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "login", "iban")

#: Words that announce a secret value.
SECRET_CUES = ("token", "secret", "api_key", "apikey", "api-key", "access_key", "private_key")
#: Words that announce a value which people choose, so it may be short and have any marks.
PASSWORD_CUES = ("password", "passwd")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+", re.ASCII)
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NUMBER = re.compile("[0-9]+")
SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([A-Za-z0-9_+/=.-]{16,})""")
PASSWORD = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"'<>]{3,}[^\s"'<>.,;:)\]}]))""")
LOGIN = re.compile(r"[^\s/:@]+:[^\s/@]+(?=@)")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Length of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}
IBANS = {country: re.compile(rf"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
         for country, length in IBAN_LENGTHS.items()}


def anchors() -> ahocorasick.Automaton:
    """The automaton; each anchor carries the kinds it may start."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("@", 1))
    automaton.add_word("://", ("login", 3))
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
        automaton.add_word(f"+{digit}", ("phone", 2))
    for kind, cues in (("secret", SECRET_CUES), ("password", PASSWORD_CUES)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def valid_ip(text: str) -> bool:
    return all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in text.split("."))


def valid_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and luhn(digits)


def valid_phone(text: str) -> bool:
    return 9 <= len(DIGIT.findall(text)) <= 15


def valid_iban(text: str) -> bool:
    packed = text.replace(" ", "")
    number = "".join(str(int(c, 36)) for c in packed[4:] + packed[:4])
    return 15 <= len(packed) <= 34 and int(number) % 97 == 1


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)``, by kind and start; end is exclusive.

    Spans of one kind never overlap: the leftmost match wins, and a match
    that fails validation still covers its characters, except for ``iban``.
    """
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    end = dict.fromkeys((*KINDS, "at"), 0)  # where each kind's last match ended

    def take(kind: str, pattern: re.Pattern, start: int, valid=None) -> None:
        if start >= end[kind] and (m := pattern.match(text, start)):
            end[kind] = m.end()
            if valid is None or valid(m[0]):
                spans[kind].append((kind, start, m.end()))

    for last, (anchor, size) in automaton.iter(text):
        start = last - size + 1
        if anchor == "digit":
            take("ip", IP, start, valid_ip)
            if start >= end["ip"]:  # no later digit of this number starts a match either
                end["ip"] = NUMBER.match(text, start).end()
            take("card", CARD, start, valid_card)
            if start - 2 >= end["iban"] and (country := text[start - 2:start]).isalpha():
                m = IBANS.get(country, IBAN).match(text, start - 2)
                if m and valid_iban(m[0]):
                    end["iban"] = m.end()
                    spans["iban"].append(("iban", *m.span()))
        elif anchor == "phone":
            take("phone", PHONE, start, valid_phone)
        elif anchor == "@":
            before = text[max(end["email"], end["at"]):start]
            local = len(before) - len(before.rstrip(LOCAL_PART))
            end["at"] = start + 1
            if local and (m := DOMAIN.match(text, start + 1)):
                end["email"] = m.end()
                spans["email"].append(("email", start - local, m.end()))
        elif anchor == "login":
            take("login", LOGIN, last + 1)
        elif last + 1 >= end["secret"] and (
                m := (PASSWORD if anchor == "password" else SECRET).match(text, last + 1)):
            end["secret"] = m.end()
            spans["secret"].append(("secret", *m.span(m.lastindex)))
    return [span for kind in KINDS for span in spans[kind]]


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace spans by their kind, as in ``<email>``; overlapping spans
    become one mask, named for the first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every text, one row per row of ``docs``.

    Returns ``doc_id``, a count for each base kind, ``base_sha256`` over the
    base spans and ``spans`` with all of them, as ``kind:start:end`` joined by
    commas, in code points. A null or empty text has none.
    """
    names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]

    def run(batches):
        automaton = anchors()
        for batch in slices(batches):
            found = [find_spans(t, automaton) for t in texts(batch)]
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64())
                      for kind in BASE_KINDS]
            digests = [hashlib.sha256(joined(b).encode()).hexdigest() for b in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()),
                 pa.array(map(joined, found), pa.string())], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
             "base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; other columns and
    null texts stay as they are."""
    def run(batches):
        automaton = anchors()
        for batch in slices(batches):
            masked = [None if t is None else mask(t, find_spans(t, automaton))
                      for t in batch.column("text").to_pylist()]
            yield with_column(batch, "text", pa.array(masked, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
