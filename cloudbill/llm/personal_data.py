"""Personal data in texts, found by anchors and local parsers.

One Aho-Corasick pass over a text finds the characters and cues that personal
data can't do without: at-signs, plus signs, digits, URL schemes and words
that announce an account.  At each anchor a small parser works out how far
the datum reaches and whether it is valid; the rest of the text is never
looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w

#: Kinds in the order in which results list them.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
#: Words that announce an account or identity number.
CUES = ("iban", "account", "acct", "ssn", "social security", "passport", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NUMBER = re.compile(r"(?: (?:no|nr|number|num)\b)?[.:#= ]{1,4}([0-9](?:[ -]?[0-9]){5,17})(?![A-Za-z0-9])", re.IGNORECASE)


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in {"@": "email", "+": "phone", "://": "login", **dict.fromkeys("0123456789", "digit")}.items():
        found.add_word(anchor, (kind, len(anchor)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_iban(code: str) -> bool:
    """Whether the check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of each datum, by kind in the order of ``KINDS``, then by start.

    Data of one kind never overlap.  A string that turns out invalid is
    passed over as a whole; nothing inside it is tried again.
    """
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)  # up to where each kind has been settled
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", at, m.end()))
            if at >= done["ip"]:
                m = _IP.match(text, at)
                done["ip"] = (m or _DIGITS.match(text, at)).end()
                if m and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                    found.append(("ip", at, m.end()))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                found.append(("email", start, m.end()))
        elif anchor == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append(("phone", at, m.end()))
        elif anchor == "login":
            start = at
            while start > done["login"] and text[start - 1].isalpha() and text[start - 1].isascii():
                start -= 1
            if start < at and (m := _LOGIN.match(text, at)):
                done["login"] = m.end()
                found.append(("login", start, m.end()))
        elif at >= max(done["iban"], done["account"]) and not (at and text[at - 1].isalnum()):
            begin = last + 1
            while begin < min(len(text), last + 4) and text[begin] in " :#":
                begin += 1
            if (m := _IBAN.match(text, begin)) and passes_iban(m[0].replace(" ", "")):
                done["iban"] = m.end()
                found.append(("iban", begin, m.end()))
            elif m := _NUMBER.match(text, last + 1):
                done["account"] = m.end()
                found.append(("account", m.start(1), m.end()))
    return sorted(found, key=lambda datum: (KINDS.index(datum[0]), datum[1]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        data = [[{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, kind)], ["doc_id", "data"])


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``data``: kind, start and end (code points, end
    exclusive) of each datum.  Null and empty texts have none; repeated rows
    give equal results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan, "doc_id bigint, data array<struct<kind:string,start:bigint,end:bigint>>")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in all documents, counted by kind, with a digest of the four basic kinds."""
    basic = KINDS[:4]
    text = "array_join(transform({}, d -> concat_ws(':', d.kind, d.start, d.end)), ',')"
    return personal_data(w.documents(spark, sf_dir)).selectExpr(
        "doc_id", *(f"CAST(size(filter(data, d -> d.kind = '{k}')) AS BIGINT) AS n_{k}" for k in basic),
        f"sha2({text.format(f'filter(data, d -> d.kind IN {basic})')}, 256) AS base_sha256", f"{text.format('data')} AS spans")
