"""Byte-pair encoding of many texts together: each different word is merged once, all side by side.

It gives the same ids as ``tokens.encode``, and is faster where words repeat.  Long words,
and those with characters in which versions of Unicode differ, are left to the automaton.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from citypulse.llm.tokens import RARE, WordTokenizer

TOGETHER = 1 << 24  # bytes of text whose words are merged together
WORDS = 1 << 16  # merged side by side, so that they stay in the processor's cache
LONG = 40  # characters; merging takes a round for each merge of the longest word
SLOTS = 1 << 20  # of the table in which pairs are looked up
NONE = np.iinfo(np.int32).max  # rank of pairs that aren't merged


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Packed 32-bit integers as lists."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _join(strings: pa.StringArray) -> str:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), " ")[0].as_py()


class MergeTokenizer(WordTokenizer):
    """Encodes whole arrays of text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        ids = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = max(ids.values()) + 1
        self.pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        places = [-1] * (SLOTS + len(merges))  # of pairs in the merge list; each stands in the first free slot from its own
        for place, slot in enumerate(self.slot(self.pairs).tolist()):
            while places[slot] >= 0:
                slot += 1
            places[slot] = place
        self.places = np.array(places, np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.inner = np.array([ids[c] for c in self._bytes], np.int32)
        self.last = np.array([ids[c + self.word_end] for c in self._bytes], np.int32)
        self._words = regex.compile(self._split.pattern + "| ")
        self._rare = f"[\\x{{{RARE:x}}}-\\x{{10ffff}}]"
        letters = "".join(filter(str.isalpha, map(chr, range(RARE))))
        self.letters_stay = self._split.findall(letters) == [letters]

    @staticmethod
    def slot(pairs: np.ndarray) -> np.ndarray:
        return pairs * 0x9E3779B1 >> 16 & SLOTS - 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge list."""
        pairs = left.astype(np.int64) * self.size + right
        slot, rank = self.slot(pairs), np.full(len(pairs), NONE, np.int32)
        place = self.places.take(slot)
        left_over = np.flatnonzero(place >= 0)
        place = place.take(left_over)
        while len(left_over):
            same = self.pairs.take(place) == pairs.take(left_over)
            rank[left_over[same]] = place[same]
            left_over = left_over[~same]
            slot[left_over] += 1
            place = self.places.take(slot.take(left_over))
            left_over, place = left_over[place >= 0], place[place >= 0]
        return rank

    def merge(self, words: pa.StringArray) -> pa.ListArray:
        """Token ids of different words; a blank has none."""
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        text = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        token, word = self.inner[text], np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends))
        token[ends[1:] - ends[0] - 1] = self.last[text[ends[1:] - ends[0] - 1]]
        token, word = (a[text != ord(" ")] for a in (token, word))
        inside = np.append(word[1:] == word[:-1], False)[: len(word)]
        rank = np.where(inside, self.rank(token, np.append(token[1:], 0)[: len(token)]), NONE)
        done = [(token[:0], word[:0])]
        while len(token):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(rank, first)
            least = np.repeat(least, np.diff(np.append(first, len(word))))
            going = least < NONE
            done.append((token[~going], word[~going]))
            token, word, rank, least = token[going], word[going], rank[going], least[going]
            at = np.flatnonzero(rank == least)
            # Of equal tokens in a row, every other pair is merged, from the left.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - run) % 2 == 0]
            token[at] = self.merged.take(rank.take(at))
            stay = np.ones(len(token), bool)
            stay[at + 1] = False
            # The merged token takes the place of two, so its right neighbour is that of the second.
            token, word, rank = token[stay], word[stay], rank[stay]
            at -= np.arange(len(at))
            changed = np.append(at, at[at > 0] - 1)
            after = np.minimum(changed + 1, len(token) - 1)
            fits = (word.take(after) == word.take(changed)) & (after > changed)
            rank[changed] = np.where(fits, self.rank(token.take(changed), token.take(after)), NONE)
        token, word = (np.concatenate(a) for a in zip(*done))
        ends = np.append(0, np.cumsum(np.bincount(word, minlength=len(words))))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token[np.argsort(word, kind="stable")]))

    def encode_all(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of each text."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = split.flatten().dictionary_encode()
        different = _join(found.dictionary)
        if not len(texts) or self._specials and self._specials.search(different):  # these may hold blanks
            return _lists([self.encode(text) for text in texts.to_pylist()])
        pieces = self.chunks(different)
        chunks = pa.array(pieces, pa.string())
        odd = pc.or_(pc.greater(pc.utf8_length(chunks), LONG), pc.match_substring_regex(chunks, self._rare))
        # Letters alone are a word; only other chunks have to be split.
        whole = pc.and_not(pc.and_(pc.utf8_is_alpha(chunks), self.letters_stay), odd)
        mixed = pc.invert(pc.or_(odd, whole))
        odd_at, whole_at, mixed_at = (np.flatnonzero(a.to_numpy(zero_copy_only=False)) for a in (odd, whole, mixed))
        parts = self._words.findall(_join(chunks.filter(mixed)))
        words = pa.concat_arrays([pa.array(parts, pa.string()), chunks.filter(whole)]).dictionary_encode()
        merged = [self.merge(words.dictionary.slice(start, WORDS)) for start in range(0, len(words.dictionary), WORDS)]
        ids = pa.concat_arrays([*merged, _lists([])]).take(words.indices)
        blanks = np.flatnonzero(pc.equal(words.indices, words.dictionary.index(" ")).to_numpy(zero_copy_only=False))
        ends = np.append(0, np.append(blanks, len(parts))[: len(mixed_at)])
        split_up = pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values)
        others = _lists([self[pieces[i]] for i in odd_at])
        place = np.empty(len(pieces), np.int64)
        place[np.concatenate([mixed_at, whole_at, odd_at])] = np.arange(len(pieces))
        ids = pa.concat_arrays([split_up, ids.slice(len(parts)), others]).take(pa.array(place[found.indices]))
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)


@lru_cache(2)
def _tokenizer(definition: str) -> MergeTokenizer:
    return MergeTokenizer(definition)


def encode_together(texts: pa.Array, definition: str, end: int) -> Iterator[pa.ListArray]:
    """Token ids of each text and ``end`` after them, for some texts at a time; NULL counts as empty."""
    tokenizer, texts = _tokenizer(definition), pc.fill_null(texts, "")
    rows = max(1, len(texts) * TOGETHER // max(texts.nbytes, 1))
    for start in range(0, len(texts), rows):
        ids = tokenizer.encode_all(texts.slice(start, rows))
        ends = ids.offsets.to_numpy()
        ids = np.insert(ids.values.to_numpy(), ends[1:], end)
        yield pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(ids))
