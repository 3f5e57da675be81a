"""Finds secrets in texts: by their form, and by the randomness of their characters.

Keys and tokens drawn at random use the characters of their encoding evenly
and in no order. Each long string gets three tests for the encoding that it
seems to have: a chi-squared test of even use, a test of runs above and below
the middle of the alphabet, and a test of serial correlation. A string that
passes them is compared with names and addresses that people write, which use
some letters more than others and seldom change between letters, digits and
signs within a word. This gives the probability that a written string looks as
random; short strings cannot reach a small one. Strings are then chosen over
the whole corpus, so that few of those chosen are written ones: every string
counts as a test, and longer ones weigh more.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.llm.texts import Span, map_texts, stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
CUES = ("pass", "secret", "token", "api")
# Alphabets of encodings, from the narrowest; a string belongs to the first that holds it.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
_RANKS = {name: {c: i for i, c in enumerate(sorted(letters))} for name, letters in ALPHABETS.items()}
# Written strings: squared frequencies of letters and of digits, summed; the share of letters that are a to f;
# and how often a character ends a word, where a capital may start one.
LETTER_SQUARES = 0.065
DIGIT_SQUARES = 0.12
HEX_LETTERS = 0.32
WORD_ENDS = 0.25
FALSE_DISCOVERIES = 0.01
USUAL_LENGTH = 32
LEVELS = 8  # probabilities are rounded up to powers of the eighth root of two
TOP_LEVEL = 60 * LEVELS
_TO_CLASSES = str.maketrans(dict.fromkeys(string.ascii_lowercase, "a") | dict.fromkeys(string.ascii_uppercase, "A") | dict.fromkeys(string.digits, "0"))


def _upper(z: float) -> float:
    """The probability of a normal value above ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def _looks_written(token: str, size: int, chi: float) -> float:
    """The probability that a written string is as even and as broken up as ``token``."""
    n = len(token)
    classes = token.translate(_TO_CLASSES)
    lower, upper, digits = (classes.count(c) for c in "aA0")
    if size == 16:
        even = HEX_LETTERS ** (lower + upper)  # no other letter occurs
    else:
        squares = (LETTER_SQUARES * (lower**2 + upper**2) + DIGIT_SQUARES * digits**2) / n**2
        usual = max(size + (n - 1) * size * squares - n, size - 1)
        even = _upper((usual - chi) / math.sqrt(2 * (2 * usual - size + 1)))
    ends = sum(a != b and a + b != "Aa" for a, b in zip(classes, classes[1:]))
    broken = _upper((ends - 0.5 - WORD_ENDS * (n - 1)) / math.sqrt(WORD_ENDS * (1 - WORD_ENDS) * (n - 1)))
    both = max(even * broken, 1e-300)
    return both * (1 - math.log(both))  # Fisher's combination of two tests


def text_probability(token: str) -> float:
    """How likely a written string is to look as random as ``token`` does; 1 where a test finds order."""
    ranks = next((r for r in _RANKS.values() if all(c in r for c in token)), None)
    if ranks is None or token.isdigit() or token.isalpha():
        return 1.0
    size, n = len(ranks), len(token)
    values = [ranks[c] for c in token]
    chi = sum(k * k for k in Counter(values).values()) * size / n - n
    even = _upper((chi - (size - 1)) / math.sqrt(2 * (size - 1)))
    high = [v >= size / 2 for v in values]
    ups = sum(high)
    downs = n - ups
    if not ups or not downs:
        return 1.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    usual = 1 + 2 * ups * downs / n
    spread = math.sqrt(max((usual - 1) * (usual - 2) / (n - 1), 1e-9))
    in_runs = 2 * _upper(abs(runs - usual) / spread)
    mean = sum(values) / n
    variance = sum((v - mean) ** 2 for v in values)
    if not variance:
        return 1.0
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / variance
    in_order = 2 * _upper(abs(serial + 1 / n) * math.sqrt(n))
    if min(even, in_runs, in_order) < 0.001:
        return 1.0
    return _looks_written(token, size, chi)


def _weight(length):
    """How much a string of this length weighs (a number or a column): longer ones are more often secrets."""
    share = length / USUAL_LENGTH
    return F.least(share, F.lit(2.0)) if isinstance(length, Column) else min(share, 2.0)


def tested_strings(text: str) -> list[tuple[Span, int]]:
    """Every string of a text that could be random, with its level: the higher, the less it looks written."""
    found = []
    for match in CANDIDATE.finditer(text):
        chance = text_probability(match[0]) / _weight(len(match[0]))
        level = math.floor(-LEVELS * math.log2(chance))
        found.append((Span("random", *match.span()), min(max(level, 0), TOP_LEVEL)))
    return found


def secrets_by_form(text: str) -> list[Span]:
    """Values given to passwords and the like, access keys and long hexadecimal strings."""
    spans = []
    lowered = text.lower()
    if any(cue in lowered for cue in CUES):
        spans += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def least_level(levels: list[tuple[int, int, float]], rate: float) -> int:
    """The level from which on strings are taken for random, so that a share of ``rate`` of them is written.

    ``levels`` holds level, number of strings and their summed weight. This is
    the procedure of Benjamini and Hochberg with weights that average one.
    """
    tests = sum(n for _, n, _ in levels)
    mean_weight = sum(w for _, _, w in levels) / max(tests, 1)
    least, so_far = TOP_LEVEL + 1, 0
    for level, n, _ in sorted(levels, reverse=True):
        so_far += n
        if 2 ** (-level / LEVELS) * mean_weight <= rate * so_far / tests:
            least = level
    return least


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end) per row of ``docs``, by start and then kind as in ``KINDS``.

    ``assign`` is a value given to a password, secret, token or key,
    ``access`` an access key, ``hex`` a long lower-case hexadecimal string and
    ``random`` a string that passes the tests of randomness; of all these in
    ``docs``, a share of ``rate`` or less should be written by people. Null
    texts have no spans, an empty table gives an empty one, and repeated rows
    each get theirs. Spans of different kinds may overlap. The strings tested
    are stored once; only their number per level reaches the driver.
    """

    def scan(text: str | None) -> list[dict]:
        found = [(s, None) for s in secrets_by_form(text or "")] + tested_strings(text or "")
        found.sort(key=lambda f: (f[0].start, KINDS.index(f[0].kind)))
        return [s._asdict() | {"level": level} for s, level in found]

    spans = "spans array<struct<kind: string, start: int, end: int, level: int>>"
    found = stored(map_texts(docs, [id_col], text_col, spans, lambda texts: [list(map(scan, texts))]), "secrets")
    tested = found.select(F.inline("spans")).filter("level is not null")
    weight = F.sum(_weight(F.col("end") - F.col("start")))
    levels = tested.groupBy("level").agg(F.count("*"), weight).collect()  # TOP_LEVEL + 1 rows at most
    least = least_level([tuple(r) for r in levels], rate)
    taken = F.filter("spans", lambda s: s["level"].isNull() | (s["level"] >= least))
    return found.select(id_col, F.transform(taken, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))
