"""Byte-pair encoding by an automaton compiled from the merge list, and decoding.

The automaton reads tokens, not characters.  It starts as one state that accepts
any base symbol.  Each merge (a, b) adds a gadget: the state behind ``a`` is
copied without its arc for ``b``, and an arc for the new token ``ab`` leads to
where ``b`` led.  After the last merge exactly one path spells each word, and it
is the word's encoding.  A state keeps the arcs it lacks, as ranges: tokens are
numbered so that those which start with a blocked token, and came after it was
blocked, follow each other.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from bisect import bisect_left, bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

RARE = 0x0530  # from this character on, versions of Unicode differ in what is a letter
CHUNKS_KEPT = 200_000  # encoded pieces of text a worker remembers at most


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


class MergeAutomaton:
    """Accepts each word's byte-pair encoding and no other split of it.

    Every merged token must be the encoding of its own text, as in any merge
    list that was learned from words.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        made = {a + b for a, b in merges}
        size = max(vocabulary.values(), default=-1) + 1
        self.ids = vocabulary
        self._reach: dict[str, int] = {}  # length of the longest token that begins with these three characters
        for token in vocabulary:
            self._reach[token[:3]] = max(len(token), self._reach.get(token[:3], 0))
        self.target = [0] * size  # the state that each token's arcs lead to
        self._parent, self._blocked = [0], [-1]  # state 0 blocks nothing
        longer: list[list[int]] = [[] for _ in range(size)]  # tokens that start with this one
        born = [0] * size
        for state, (left, right) in enumerate(merges, start=1):
            a, b, ab = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.target[ab] = self.target[b]
            self._parent.append(self.target[a])
            self._blocked.append(b)
            self.target[a] = state
            longer[a].append(ab)
            born[ab] = state
        self._number(longer, [i for t, i in vocabulary.items() if t not in made])
        self._longer, self._born = longer, born
        self._gaps: dict[int, tuple[list[int], list[int]]] = {}
        self._arcs: dict[int, int] = {}

    def _number(self, longer: list[list[int]], roots: list[int]) -> None:
        """Number tokens so that a token precedes its extensions, the latest first."""
        self._first, self._last = [0] * len(longer), [0] * len(longer)
        count, stack = 0, list(roots)
        while stack:
            token = stack.pop()
            if token < 0:
                self._last[~token] = count
                continue
            self._first[token] = count
            count += 1
            stack += [~token, *longer[token]]

    def gaps(self, state: int) -> tuple[list[int], list[int]]:
        """Starts and ends of the ranges of token numbers that ``state`` has no arc for."""
        if state not in self._gaps:
            ranges, at = [], state
            while at:
                token = self._blocked[at]
                older = self._longer[token][: bisect_left(self._longer[token], at, key=self._born.__getitem__)]
                ranges.append((self._first[token], self._first[older[-1]] if older else self._last[token]))
                at = self._parent[at]
            starts, ends = [], []
            for start, end in sorted(ranges):
                if not ends or end > ends[-1]:  # ranges lie apart or within one another
                    starts.append(start)
                    ends.append(end)
            self._gaps[state] = starts, ends
        return self._gaps[state]

    def follow(self, state: int, token: int) -> int:
        """The state behind the arc for ``token``, or -1 where there is none."""
        arc = state * len(self.target) + token
        found = self._arcs.get(arc)
        if found is None:
            starts, ends = self.gaps(state)
            number = self._first[token]
            at = bisect_right(starts, number) - 1
            found = self._arcs[arc] = -1 if at >= 0 and number < ends[at] else self.target[token]
        return found

    def encode(self, word: str, end: str = "") -> list[int]:
        """Token ids of ``word``, whose last symbol is its last character with ``end``.

        Tries the longest token first and steps back from states that lead
        nowhere; each such place is left only once.
        """
        size, spelled = len(word), word + end
        path: list[tuple[int, int, int, int]] = []  # place, state, token, and how far it reaches
        place, state, stop, dead = 0, 0, size, set()
        while place < size:
            stop = min(stop, place + self._reach.get(spelled[place : place + 3], 2))
            while stop > place:
                token = self.ids.get(spelled[place:] if stop == size else spelled[place:stop])
                if token is not None:
                    behind = self.follow(state, token)
                    if behind >= 0 and (stop, behind) not in dead:
                        path.append((place, state, token, stop))
                        place, state, stop = stop, behind, size
                        break
                stop -= 1
            else:
                if not path:
                    raise ValueError(f"no token path spells {word!r}")
                dead.add((place, state))
                place, state, _, stop = path.pop()
                stop -= 1
        return [step[2] for step in path]


class WordTokenizer(dict):
    """A byte-level vocabulary with word ends, read from the text of its JSON file.

    As a dict it remembers the packed token ids of text between blanks.  When half
    of ``CHUNKS_KEPT`` pieces are there they become the older half, from which those
    that are met again return; so frequent pieces stay and memory is bounded.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.word_end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())
        self.automaton = MergeAutomaton({t: i for t, i in model["vocab"].items() if t not in self.special}, merges)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(pattern)
        # The vocabulary's own library knows fewer letters and digits, but more capitals.
        self._split_rare = Split(Regex(pattern), "removed", invert=True)
        self._normalizer = Tokenizer.from_str(definition).normalizer
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._bytes = byte_characters()
        self._older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        packed = self._older.get(chunk)
        if packed is None:
            text = chunk
            if chunk.isascii() or max(chunk) < chr(RARE):
                words = self._split.findall(chunk)
            else:
                text = self._normalizer.normalize_str(chunk)
                words = [word for word, _ in self._split_rare.pre_tokenize_str(text)]
            if words == [text]:
                spelled = text if text.isascii() and text.isalnum() else "".join([self._bytes[b] for b in text.encode()])
                packed = array("i", self.automaton.encode(spelled, self.word_end)).tobytes()
            else:
                packed = b"".join([self[word] for word in words])
        if len(self) >= CHUNKS_KEPT // 2:
            self._older = dict(self)
            self.clear()
        self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit integers."""
        packed = []
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self.special:
                packed.append(array("i", [self.special[part]]).tobytes())
                continue
            packed += map(self.__getitem__, self.chunks(part))
        return b"".join(packed)

    def chunks(self, text: str) -> list[str]:
        """Normalized text between blanks."""
        # Lower-case letter by letter: no special form for a sigma at a word's end.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return plain.replace("\n", " ").split(" ")

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The labels of each path's arcs, separated by blanks."""
        labels = pa.ListArray.from_arrays(tokens.offsets, self.labels.take(tokens.values))
        return pc.binary_join(labels, " ")


@lru_cache(2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file; read once by the caller and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_size(definition: str) -> int:
    """One more than the greatest token id."""
    spec = json.loads(definition)
    return max(*spec["model"]["vocab"].values(), *(token["id"] for token in spec["added_tokens"])) + 1


def encode(text: Column, definition: str) -> Column:
    """Token ids of each text as an array of ints; NULL and blank texts give an empty array."""

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        packed = [tokenizer.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.py_buffer(b"".join(packed))
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, ids])
        )

    return of(text)


def decode(tokens: Column, definition: str) -> Column:
    """Text of each array of token ids, special tokens included; an empty array gives ''."""

    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        return _tokenizer(definition).decode(rows)

    return of(F.coalesce(tokens, F.array().cast("array<int>")))
