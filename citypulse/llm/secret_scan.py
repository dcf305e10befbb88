"""Find secrets in texts: assignments, access keys, hex strings and random-looking strings.

Random-looking strings are found by Shannon entropy in a window that slides over
each candidate, for one class of characters at a time.  Moving the window by one
character changes two counts, so a candidate costs time in proportion to its
length.  Strings that the allow-list describes (words, numbers, UUIDs) are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_LENGTH, ACCESS_LENGTH = 12, 18
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
SOLID = re.compile(r"(?<!\S)\S{16,}")  # no access key, hex string or candidate is shorter or holds a blank

WINDOW = 20
#: Characters of each class and the least bits per character that make a window look random.
CLASSES = (
    (re.compile(rf"[0-9A-Fa-f]{{{WINDOW},}}"), 3.0),
    (re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.8),
)
ALLOWED = (
    r"[A-Za-z]+([-_/=+][A-Za-z]+)*",  # words
    r"[0-9]+([-_/=+][0-9]+)*",  # numbers, dates
    r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
)


def random_windows(text: str, least: float, width: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of ``width`` with at least ``least`` bits a character."""
    counts: dict[str, int] = {}
    weight = 0.0  # sum of n * log2(n) over the counts; the window's entropy is log2(width) - weight / width
    most = width * (log2(width) - least) + 1e-9
    start = end = -1
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        weight += (n + 1) * log2(n + 1) - (n * log2(n) if n else 0)
        if i >= width:
            n = counts[text[i - width]]
            counts[text[i - width]] = n - 1
            weight += ((n - 1) * log2(n - 1) if n > 1 else 0) - n * log2(n)
        if i >= width - 1 and weight <= most:
            if i - width + 1 > end:
                if end > 0:
                    yield start, end
                start = i - width + 1
            end = i + 1
    if end > 0:
        yield start, end


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of one text in code points, by start and then kind."""
    spans = set()
    small = text.lower()
    if any(word in small for word in ASSIGN_WORDS):
        spans |= {("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH}
    for solid in SOLID.finditer(text):
        at, string = solid.start(), solid[0]
        spans |= {("access", at + m.start(), at + m.end()) for m in ACCESS.finditer(string) if len(m[0]) >= ACCESS_LENGTH}
        spans |= {("hex", at + m.start(), at + m.end()) for m in HEX.finditer(string)}
        for characters, least in CLASSES:
            for m in characters.finditer(string):
                if not allowed.fullmatch(m[0]):
                    first = at + m.start()
                    spans |= {("entropy", first + a, first + b) for a, b in random_windows(m[0], least)}
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, allow: tuple[str, ...] = ALLOWED) -> Column:
    """Secrets of each text as an array of ``(kind, start, end)``, end exclusive, in code points.

    ``allow`` holds patterns of whole strings that never count as random; it
    doesn't touch the other kinds.  NULL and empty texts give an empty array.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    pattern = "|".join(f"(?:{p})" for p in allow) or r"(?!)"

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def of(texts: pa.Array) -> pa.Array:
        allowed = re.compile(pattern)
        found = (find_secrets(t.as_py() or "", allowed) for t in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)

    return of(text)
