"""Find benchmark items inside documents, also with edits.

Edit distance is mapped to Hamming distance by the CGK embedding: a walk reads a text
character by character and, by a random bit for each step and character, stays or moves
on, so two walks that few edits separate read mostly the same.  Walks begin at every
place of the documents and of the items, so an item is sampled as many times as it has
characters, and one sample that misses the edits is enough.  A key samples most steps of
a walk.  How many steps there are follows from how likely a copy with the most edits
allowed keeps a stretch as long, so short items get shorter walks.

Where keys agree, up to 64 characters of the item around them are compared with the
document, many places at a time; where they are alike, a window of the item's size is
verified by exact edit distance.  Items too short to tell an edited copy from chance
count where their words stand unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 0.2  # share of an item's length
RECALL = 0.9  # least share of copies with the most edits, at random places, that keep a stretch as long as a walk
LONGEST_PIECE = 14  # characters that a walk covers on average, an even number
LEAST_LENGTH, LEAST_WORDS = 24, 4  # of items that may be edited
FIRST_LOOKS = (5, 8)  # characters after which a walk is given up if no item's walk began so
PART, STRIDE = 64, 32  # characters of an item that are compared first, and how far apart such parts begin
PART_EDITS = 1.5  # a part may have so many times the share of edits allowed for the item
SHIFT = 12  # characters by which edits may move a part's begin
FILTER_BITS = 20
BLOCK_BYTES = 1 << 20
WALKS, SAMPLED = 1, 0.9  # walks from each place (one reaches the recall sought), and the share of steps that keys sample
CHUNK = 1 << 15  # places handled at a time, which fit a processor's cache
ITEM_BYTES = 1 << 22  # items searched for in one pass over the documents
GAP = bytes(2 * PART)  # between texts

_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def plain_text(text: str | None) -> bytes:
    """A text's words, with A-Z lower-cased and any other ASCII characters as single blanks."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(_PLAIN).split())


@lru_cache(None)
def piece_length(length: int, edits: int) -> int:
    """Greatest even length of which ``RECALL`` of the copies with ``edits`` at random places keep a piece."""
    if length > 1000:  # longer items keep longer pieces
        length, edits = 1000, -(-edits * 1000 // length)
    for size in range(min(LONGEST_PIECE, length // 2 * 2), 2, -2):
        # Ways to place the edits so that all stretches between them are shorter than the piece.
        ways = sum((-1) ** j * comb(edits + 1, j) * comb(length - j * size, edits) for j in range((length - edits) // size + 1))
        if ways <= (1 - RECALL) * comb(length, edits):
            return size
    return 2


def _choices() -> list[tuple[np.ndarray, np.ndarray]]:
    """For each walk, whether it moves on after each step and character, and which steps its key samples."""
    random = np.random.default_rng(WALKS)
    moves = [random.permuted(np.tile([False, True], (2 * LONGEST_PIECE, 128)), axis=1) for _ in range(WALKS)]
    return [(move.astype(np.int32), random.random(2 * LONGEST_PIECE) < SAMPLED) for move in moves]


class Walks:
    """Walks through ``data`` from many places, step by step, with the keys of what they read."""

    def __init__(self, number: int, data: np.ndarray, at: np.ndarray) -> None:
        self.moves, self.sampled = _WALKS[number]
        self.data, self.place, self.step = data, at.astype(np.int32), 0
        self.keys = np.full(len(at), number + 1, np.uint64)

    def go(self, size: int) -> np.ndarray:
        """Go on until ``size`` characters are covered on average, and return the keys so far."""
        while self.step < 2 * size:
            read = self.data[self.place]
            if self.sampled[self.step]:
                self.keys = (self.keys + read) * np.uint64(0x9E3779B97F4A7C15)
                self.keys ^= self.keys >> np.uint64(32)
            self.place += self.moves[self.step][read]
            self.step += 1
        return self.keys

    def keep(self, some: np.ndarray) -> None:
        self.keys, self.place = self.keys[some], self.place[some]


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64((1 << FILTER_BITS) - 1)).view(np.int64)


_WALKS = _choices()


class ItemIndex:
    """Items with the places where walks begin, sorted by key, and bit masks of their parts."""

    def __init__(self, items: list, texts: list[str], max_edits: float) -> None:
        found = [(item, plain) for item, plain in zip(items, map(plain_text, texts)) if plain]
        self.items = [item for item, _ in found]
        # Blanks around a short item keep it from matching inside longer words.
        self.plain = [plain if self.editable(plain) else b" " + plain + b" " for _, plain in found]
        self.edits = [int(len(p) * max_edits) if self.editable(p) else 0 for _, p in found]
        lengths = [piece_length(len(p), e) for p, e in zip(self.plain, self.edits)]
        self.sizes = sorted(set(lengths))
        self.listed = np.zeros(1 << FILTER_BITS, bool)  # spares most places the search among all keys
        pieces, masks, heights, most = [], [], [], []
        for number, (plain, edits, size) in enumerate(zip(self.plain, self.edits, lengths)):
            data, at = np.frombuffer(plain + bytes(2 * LONGEST_PIECE), np.uint8), np.arange(len(plain) - size + 1)
            keys = []
            for number_of_walk in range(WALKS):
                walks = Walks(number_of_walk, data, at)
                for shorter in (*FIRST_LOOKS, size):
                    self.listed[_slots(walks.go(min(shorter, size)))] = True
                keys.append(walks.keys)
            keys, at = np.concatenate(keys), np.tile(at, WALKS)
            begins = [*range(0, len(plain) - PART, STRIDE), max(0, len(plain) - PART)]
            part = np.minimum(at // STRIDE, len(begins) - 1)
            pieces.append((keys, np.full(len(keys), number), at, part + len(masks), at - np.array(begins)[part]))
            for begin in begins:
                mask = [0] * 32
                for i, c in enumerate(plain[begin : begin + PART]):
                    mask[c & 31] |= 1 << i
                masks.append(mask)
                heights.append(min(PART, len(plain)))
                most.append(min(edits, int(heights[-1] * max_edits * PART_EDITS)))
        columns = [np.concatenate(c) for c in zip(*pieces)] if pieces else [np.empty(0, np.uint64)] * 5
        order = np.argsort(columns[0])
        self.keys, self.first, self.count = np.unique(columns[0][order], return_index=True, return_counts=True)
        (self.item, self.at, self.part, self.into) = (c[order].astype(np.int32) for c in columns[1:])
        self.masks, self.heights, self.most = np.array(masks, np.uint64).reshape(-1, 32), np.array(heights, np.int64), np.array(most, np.int64)
        self.listed[_slots(self.keys)] = True

    @staticmethod
    def editable(plain: bytes) -> bool:
        return len(plain) >= LEAST_LENGTH and plain.count(b" ") >= LEAST_WORDS - 1

    def places(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where walks through ``data`` share a key with walks through items, and which these are, in chunks."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for begin in range(0, len(data) - 2 * LONGEST_PIECE, CHUNK) if len(self.keys) else ():
            some = data[begin : begin + CHUNK + 2 * LONGEST_PIECE]
            for number in range(WALKS):
                begun = np.arange(min(CHUNK, len(some) - 2 * LONGEST_PIECE))
                walks = Walks(number, some, begun)
                for shorter in FIRST_LOOKS:
                    if shorter <= self.sizes[0]:
                        going = np.flatnonzero(self.listed[_slots(walks.go(shorter))])
                        walks.keep(going)
                        begun = begun[going]
                for longer in self.sizes:
                    keys = walks.go(longer)
                    likely = np.flatnonzero(self.listed[_slots(keys)])
                    key = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
                    same = self.keys[key] == keys[likely]
                    found.append((begun[likely[same]] + begin, key[same]))
        at, key = map(np.concatenate, zip(*found))
        chunk = np.cumsum(self.count[key]) // CHUNK
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(chunk)) + 1):
            n = self.count[key[some]]
            yield np.repeat(at[some], n), np.repeat(self.first[key[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())

    def alike(self, data: np.ndarray, at: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the parts around the pieces match with few edits (bit-parallel, as in ``edit_distance_within``)."""
        part = self.part[piece]
        masks, row, one = self.masks.ravel(), part.astype(np.int64) * 32, np.uint64(1)
        last = (self.heights[part] - 1).astype(np.uint64)
        up, down, now = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), np.uint64), self.heights[part]
        best, begin = now.copy(), at - self.into[piece] - SHIFT
        for step in range(PART + 2 * SHIFT):
            same = masks[row + (data[begin + step] & 31)]
            across = (((same & up) + up) ^ up) | same
            more, less = down | ~(across | up), up & across
            now = now + (more >> last & one).view(np.int64) - (less >> last & one).view(np.int64)
            np.minimum(best, now, out=best)
            same |= down
            more, less = more << one, less << one
            up, down = less | ~(same | more), more & same
        return best <= self.most[part]

    def search(self, data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, edits)`` of the items in the texts that begin at ``begins``."""
        ends = np.append(begins[1:], len(data)) - len(GAP)
        seen = set()
        for at, piece in self.places(data):
            good = self.alike(data, at, piece)
            at, piece = at[good], piece[good]
            text = np.searchsorted(begins, at, "right") - 1
            seen.update(zip(text.tolist(), self.item[piece].tolist(), ((at - self.at[piece]) // PART).tolist()))
        for text, item, place in seen:
            plain, edits = self.plain[item], self.edits[item]
            low, high = place * PART - edits, (place + 1) * PART + len(plain) + edits
            around = data[max(low, begins[text]) : min(high, ends[text])].tobytes()
            apart = edit_distance_within(plain, around.strip() if edits else around)
            if apart <= edits:
                yield text, item, apart


def _blocks(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Plain texts joined into blocks, each between blanks and zeros: data, where texts begin, their ids."""
    parts, begins, ids, size = [GAP], [], [], len(GAP)
    for name, text in zip(frame["id"], frame["text"]):
        parts.append(b" " + plain_text(text) + b" " + GAP)
        begins.append(size)
        ids.append(name)
        size += len(parts[-1])
        if size >= BLOCK_BYTES:
            yield np.frombuffer(b"".join(parts), np.uint8), np.array(begins), ids
            parts, begins, ids, size = [GAP], [], [], len(GAP)
    if ids:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(begins), ids


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Least number of edits that turn ``item`` into some part of ``text`` (bit-parallel)."""
    if item in text:
        return 0
    where: dict[int, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(item)) - 1
    last = len(item) - 1
    up, down, now = full, 0, len(item)
    best = now
    for c in text:
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = (down | ~(across | up)) & full, up & across
        now += (more >> last & 1) - (less >> last & 1)
        best = min(best, now)
        same |= down
        more, less = more << 1 & full, less << 1 & full
        up, down = (less | ~(same | more)) & full, more & same
    return best


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", max_edits: float = MAX_EDITS,
) -> DataFrame:
    """Benchmark items found in documents: ``(<id_col>, <item_col>, edits)``.

    An item counts as contained if at most ``max_edits`` of its length must be
    edited to match some part of the document; case, punctuation and line breaks
    don't matter.  Items under ``LEAST_LENGTH`` characters or ``LEAST_WORDS`` words
    count only as the same words in a row.  One row per document and item.  NULL
    texts and items without a word match nothing.  Large item tables take several
    passes over the documents.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    wanted = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    passes = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES

    def found(number: int) -> DataFrame:
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        index = ItemIndex([r["item"] for r in rows], [r["text"] for r in rows], max_edits)

        def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for data, begins, ids in _blocks(frame):
                    rows = [(ids[text], index.items[item], edits) for text, item, edits in index.search(data, begins)]
                    yield pd.DataFrame(rows, columns=["id", "item", "edits"])

        return texts.mapInPandas(search, f"id {id_type}, item {item_type}, edits int")

    every = reduce(DataFrame.unionByName, map(found, range(passes)))
    return every.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.min("edits").alias("edits"))


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options: str | float) -> DataFrame:
    """Ids of the documents that contain a benchmark item, each once."""
    return contained_items(docs, items, id_col, **options).select(id_col).distinct()
