"""Finds personal data by anchors: short cues that an automaton finds in one pass over a text.

From each anchor a small parser expands to both sides as far as the form of
the data reaches, and validates what it holds: at-signs give mail addresses,
digits give network addresses and payment cards, plus signs telephone numbers,
schemes addresses with a login in them, and words for identifiers the account
numbers after them.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from trigon.llm.texts import SPANS, Span, map_texts

KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn")

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s@/]+)?@[A-Za-z0-9.-]+")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
NUMBER = re.compile(r"(?:\x20?(?:number|no\.?|nr\.?|id))?[\x20:=#]{1,3}([0-9](?:[\x20-]?[0-9]){6,17})(?![0-9])", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_valid(code: str) -> bool:
    moved = code[4:] + code[:4]
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


@lru_cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, cues in {
        "@": "@",
        "+": "+",
        "digit": string.digits,
        "scheme": SCHEMES,
        "cue": [form for cue in CUES for form in (cue, cue.capitalize(), cue.upper())],
    }.items():
        for cue in cues:
            automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


class _Parsers:
    """Expands anchors of one text; ``free[kind]`` is where the last string of that form ended."""

    def __init__(self, text: str):
        self.text = text
        self.free = dict.fromkeys(KINDS, 0)
        self.spans: list[Span] = []

    def _take(self, kind: str, start: int, end: int, valid: bool) -> None:
        self.free[kind] = end
        if valid:
            self.spans.append(Span(kind, start, end))

    def at_sign(self, at: int, after: int) -> None:
        start = at
        while start > self.free["email"] and self.text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(self.text, after) if start < at else None
        if domain:
            self._take("email", start, domain.end(), True)

    def digit(self, at: int, after: int) -> None:
        if at >= self.free["ip"]:
            if m := IP.match(self.text, at):
                parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
                self._take("ip", at, m.end(), all(len(part) < 4 and int(part) <= 255 for part in parts))
            else:  # then none starts later in this run of digits either
                self.free["ip"] = DIGITS.match(self.text, at).end()
        if at >= self.free["card"] and (m := CARD.match(self.text, at)):
            digits = _digits(m[0])
            self._take("card", at, m.end(), 16 <= len(digits) <= 19 and luhn(digits))

    def plus(self, at: int, after: int) -> None:
        if at >= self.free["phone"] and (m := PHONE.match(self.text, at)):
            self._take("phone", at, m.end(), 8 <= len(_digits(m[0])) <= 15)

    def scheme(self, at: int, after: int) -> None:
        if at >= self.free["login"] and (m := LOGIN.match(self.text, after)):
            self._take("login", at, m.end(), True)

    def cue(self, at: int, after: int) -> None:
        start = after
        while start < len(self.text) and start < after + 3 and self.text[start] in " :=#":
            start += 1
        if start >= self.free["iban"] and (m := IBAN.match(self.text, start)):
            # A word in capitals after the number is not part of it: the check digits tell where it ends.
            for end in range(len(m[0]), 14, -1):
                if m[0][end - 1] != " " and iban_valid(m[0][:end].replace(" ", "")):
                    self._take("iban", start, start + end, True)
                    return
        if after >= self.free["account"] and (m := NUMBER.match(self.text, after)):
            self._take("account", m.start(1), m.end(1), True)


def find_personal_data(text: str | None) -> list[Span]:
    """All spans of a text, by kind as in ``KINDS`` and then start."""
    parsers = _Parsers(text or "")
    expand = {"@": parsers.at_sign, "+": parsers.plus, "digit": parsers.digit, "scheme": parsers.scheme, "cue": parsers.cue}
    for last, (kind, size) in _anchors().iter(parsers.text):
        expand[kind](last - size + 1, last + 1)
    return sorted(parsers.spans, key=lambda s: (KINDS.index(s.kind), s.start))


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end) per row of ``docs``.

    Kinds are mail addresses, network addresses, payment cards, telephone
    numbers, web addresses with a login, IBANs and account numbers. Null texts
    have no spans. Spans of different kinds may overlap.
    """

    def scan(texts: list) -> list:
        return [[[s._asdict() for s in find_personal_data(t)] for t in texts]]

    return map_texts(docs, [id_col], text_col, f"spans {SPANS}", scan)
