"""Stretches of words that repeat periodically, found as maximal pairs of equal stretches.

A run with period q is a pair of places, q words apart, from which the text goes on
alike for the run's length less q.  Such a pair is maximal: the words before the two
places differ, and so do those after the equal stretches.  Conversely, a maximal pair
whose distance is small against its equal stretch, without a nearer pair for the same
stretch, spans exactly one run, so nothing has to be extended afterwards.

Places are sorted by the words that follow them.  The lengths that neighbours in this
order share form a tree of intervals, which is walked bottom-up.  Each node holds its
places in text order, and their class is the word to their left: where two nodes are
joined, neighbouring places of unlike class are maximal pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH, MIN_EXPONENT = 6, 4  # words of a run, and how many periods it has at least
BLOCK_BYTES = 1 << 22  # text searched at a time
FOUND = pa.struct([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("words", pa.int64()), ("collapsed", pa.string()),
])

Run = tuple[int, int, int]  # start, length, period


def least_repeat(min_length: int, min_exponent: int) -> int:
    """The fewest words that the two equal stretches of a run can have."""
    return min(max(min_length - q, (min_exponent - 1) * q) for q in range(1, min_length + 1))


def texts_with_repeats(words: Sequence[bytes], ends: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts in which any ``size`` words come again, by 64-bit hashes: none is missed."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    text = np.repeat(np.arange(len(ends), dtype=np.uint64), np.diff(ends, prepend=0))
    count = max(0, len(words) - size + 1)
    mixed = text[:count]
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    within = text[:count] == text[len(text) - count :]
    mixed, text = mixed[within], text[:count][within]
    ordered = np.sort(mixed)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(text[np.isin(mixed, again)]).astype(np.int64) if len(again) else np.empty(0, np.int64)


def _stretch_ranks(ids: np.ndarray, size: int) -> np.ndarray:
    """Rank of each place by its next ``size`` words: how many places come before its equals."""
    span = int(ids.max()) + 2
    padded = np.append(ids + 1, np.zeros(size, np.int64))
    keys, width = padded[: len(ids)], span
    for i in range(1, size):
        if width > (1 << 62) // span:  # number the keys anew before they outgrow 64 bits
            keys, width = np.unique(keys, return_inverse=True)[1], len(ids)
        keys, width = keys * span + padded[i : i + len(ids)], width * span
    ranks = np.unique(keys, return_inverse=True)[1]
    counts = np.bincount(ranks)
    return (np.cumsum(counts) - counts)[ranks]


def sorted_places(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that share ``size`` words or more with another, by the words that follow,
    and how many words each shares with the one before it.

    Equal words have equal ``ids``.  Fewer than ``size`` shared words count as none.
    Ranks for a stretch of words give those for twice the length.
    """
    total, levels = len(ids), []
    ranks = np.append(_stretch_ranks(ids, size), total)
    unclear = repeated = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    while True:
        levels.append(ranks)
        if not len(unclear):
            break
        ahead = ranks[np.minimum(unclear + (size << len(levels) - 1), total)]
        order = np.lexsort((ahead, ranks[unclear]))
        unclear, ahead, old = unclear[order], ahead[order], ranks[unclear[order]]
        new_group = np.append(True, old[1:] != old[:-1])
        new_rank = new_group | np.append(True, ahead[1:] != ahead[:-1])
        index = np.arange(len(order))
        first = np.maximum.accumulate(np.where(new_group, index, 0))
        alike = np.maximum.accumulate(np.where(new_rank, index, 0))
        ranks = ranks.copy()
        ranks[unclear] = old + alike - first
        unclear = unclear[np.bincount(alike, minlength=len(order))[alike] > 1]
    ordered = repeated[np.argsort(ranks[repeated])]
    a, b = ordered[:-1].copy(), ordered[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        step = (levels[level][a] == levels[level][b]) * (size << level)
        a, b = a + step, b + step
    padded = np.append(ids, -1)
    going = np.flatnonzero(a > ordered[:-1])
    for _ in range(size - 1):
        going = going[padded[a[going]] == padded[b[going]]]
        a[going] += 1
        b[going] += 1
    return ordered, np.append(0, a - ordered[:-1])


def _join(older: list[int], newer: list[int], shared: int, left: Sequence[int], reach: int, found: list[Run]) -> list[int]:
    """Unite two nodes whose places share ``shared`` words, adding maximal pairs of neighbours at most ``reach`` apart."""
    few, many = (newer, older) if len(newer) <= len(older) else (older, newer)
    last = -1
    for i, place in enumerate(few):
        at = bisect_left(many, place)
        if at and many[at - 1] > last and place - many[at - 1] <= reach and left[place] != left[many[at - 1]]:
            found.append((many[at - 1], shared + place - many[at - 1], place - many[at - 1]))
        if at < len(many) and many[at] - place <= reach and (i + 1 == len(few) or few[i + 1] > many[at]) and left[place] != left[many[at]]:
            found.append((place, shared + many[at] - place, many[at] - place))
        last = place
    if 8 * len(few) < len(many):
        for place in few:
            insort(many, place)
    else:
        many += few
        many.sort()
    return many


def maximal_pairs(places: list[int], shares: list[int], left: Sequence[int], min_length: int, min_exponent: int) -> Iterator[Run]:
    """Runs from sorted places: walks the tree of shared lengths bottom-up."""
    found: list[Run] = []
    nodes: list[tuple[int, list[int]]] = []  # left siblings of the path to the current node, with what they share with it

    def close(node: list[int], share: int) -> list[int]:
        while nodes and nodes[-1][0] >= max(share, 1):
            shared, older = nodes.pop()
            node = _join(older, node, shared, left, shared // (min_exponent - 1), found)
        return node

    node: list[int] = []
    for place, share in zip(places, shares):
        node = close(node, share)
        if share:
            nodes.append((share, node))
        node = [place]
    close(node, 0)
    return (run for run in found if run[1] >= min_length)


def find_runs(texts: Sequence[Sequence[bytes]], min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> list[list[Run]]:
    """Runs ``(start, length, period)`` of each text's words, by start and period.

    A run has its smallest period, spans at least ``min_length`` words and
    ``min_exponent`` periods (3 or more), and no word next to it continues it.
    """
    if min_exponent < 3:
        raise ValueError("runs of fewer than three periods aren't told apart by neighbouring places")
    size = least_repeat(min_length, min_exponent)
    runs: list[list[Run]] = [[] for _ in texts]
    ends = np.cumsum([len(words) for words in texts])
    numbers = texts_with_repeats([word for words in texts for word in words], ends, size)  # the others have no run
    if not len(numbers):
        return runs
    ids, starts, count = [], [], 0
    for number in numbers.tolist():
        known: dict[bytes, int] = {}
        ids.append(np.fromiter((known.setdefault(word, len(known)) for word in texts[number]), np.int64, len(texts[number])) + count)
        starts.append(count)
        count += len(texts[number])
    joined = np.concatenate(ids)  # words of different texts never get the same number
    ordered, shares = sorted_places(joined, size)
    left = np.append(-1, joined[:-1]).tolist()
    for start, length, period in maximal_pairs(ordered.tolist(), shares.tolist(), left, min_length, min_exponent):
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[numbers[text]].append((start - starts[text], length, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def collapse(words: Sequence[bytes], runs: Sequence[Run]) -> bytes:
    """The words without those that repeat a run's first period, joined by blanks."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(text: Column, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> Column:
    """A struct of a text's ``runs``, its number of ``words``, and ``collapsed``: the text with one period of each run.

    Words are runs of characters other than ASCII blanks.  NULL and blank texts have no
    runs and collapse to ''.  Long texts are searched whole.
    """

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, words bigint, collapsed string")
    def of(texts: pa.Array) -> pa.Array:
        rows: list[dict] = []
        block: list[list[bytes]] = []

        def search() -> None:
            for words, runs in zip(block, find_runs(block, min_length, min_exponent)):
                named = [{"start": s, "length": n, "period": q} for s, n, q in runs]
                rows.append({"runs": named, "words": len(words), "collapsed": collapse(words, runs).decode("utf-8", "replace")})
            block.clear()

        held = 0
        for cell in texts:
            body = (cell.as_py() or "").encode("utf-8", "replace")
            if held and held + len(body) > BLOCK_BYTES:
                search()
                held = 0
            block.append(body.split())
            held += len(body)
        search()
        return pa.array(rows, FOUND)

    return of(text)
