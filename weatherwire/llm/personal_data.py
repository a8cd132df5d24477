"""Finding personal data by anchor expansion.

An Aho-Corasick automaton scans a text once for anchors: at-signs, plus signs, digits,
URL schemes and words that announce an identifier. From each anchor a small parser
expands to the full boundary and validates what it found. Matches of one kind never
overlap, and a failed validation isn't retried within the same stretch."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9]+")
CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: User and password in an address, and the value that follows an identifier cue.
LOGIN = re.compile(r"[^\s/@:]++:[^\s/@]++(?=@)")
CUED = r"\s{0,3}(?i:number|no\.?|id)?\s{0,3}"
VALUE = re.compile(CUED + r"[:=#]\s{0,3}[\"']?((?=[A-Za-z0-9])[A-Za-z0-9_+/~-]++(?:={0,2}\.[A-Za-z0-9_+/~-]++)*+={0,2})")
#: Bank accounts of 15 to 34 characters, often written in groups.
IBAN = re.compile(CUED + r"[:=#]?\s{0,3}[\"']?([A-Za-z]{2}[0-9]{2}(?:[ \u00a0-]?[A-Za-z0-9]){11,30})")
SHORTEST = 6
CUES = ("account", "iban", "passport", "ssn", "password", "passwd", "token", "secret", "api_key", "apikey", "login", "username")


@cache
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for c in "@+0123456789":
        automaton.add_word(c, "0" if c.isdigit() else c)
    automaton.add_word("://", ":")
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(form, "cue")
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def iban(text: str, at: int) -> tuple[int, int] | None:
    """The span of the longest account number after a cue whose check digits are right."""
    if match := IBAN.match(text, at):
        start, end = match.span(1)
        while end > start:
            number = re.sub("[ \u00a0-]", "", text[start:end])
            if len(number) < 15:
                break
            if not text[end : end + 1].isalnum() and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
                return start, end
            end -= 1
    return None


def find(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by kind and then start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for at, anchor in anchors().iter(text):
        if anchor == "0":
            if at >= done["ip"]:
                if match := IP.match(text, at):
                    if all(int(part) <= 255 for part in (p.lstrip("0")[:4] or "0" for p in match[0].split("."))):
                        found["ip"].append(match.span())
                done["ip"] = (match or DIGITS.match(text, at)).end()
            if at >= done["card"]:
                match = CHAIN.match(text, at)
                done["card"] = match.end() if match else at + 1
                if match and len(match[0]) >= 13:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        found["card"].append(match.span())
        elif anchor == "@":
            if at >= done["email"]:
                before = text[done["email"] : at]
                start = at - len(before) + len(before.rstrip(LOCAL))
                match = DOMAIN.match(text, at + 1) if start < at else None
                if match:
                    found["email"].append((start, match.end()))
                done["email"] = match.end() if match else at + 1
        elif anchor == "+":
            if at >= done["phone"] and (match := PHONE.match(text, at)):
                done["phone"] = match.end()
                if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    found["phone"].append(match.span())
        elif anchor == ":":
            if at >= done["login"] and (match := LOGIN.match(text, at + 1)):
                done["login"] = match.end()
                found["login"].append(match.span())
        elif at >= done["account"]:
            if span := iban(text, at + 1):
                done["account"] = span[1]
                found["account"].append(span)
            elif (match := VALUE.match(text, at + 1)) and len(match[1]) >= SHORTEST:
                done["account"] = match.end()
                if any(map(str.isdigit, match[1])):
                    found["account"].append(match.span(1))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


SPANS = "array<struct<kind: string, start: long, end: long>>"


def spans(text: Column | str) -> Column:
    """The spans of personal data in a text column; null texts have none."""

    @F.arrow_udf(SPANS)
    def of(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(t or "")] for t in texts.to_pylist()], kind)

    return of(text)


def hide(text: str) -> str:
    """``text`` with each stretch of personal data replaced by its kind in brackets;
    overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in find(text)):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the personal data in ``text`` hidden; nulls stay null."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else hide(t) for t in texts.to_pylist()], pa.string())

    return documents.withColumn(text, of(text))
