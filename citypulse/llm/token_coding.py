"""Lossless coding of token ids, which mixes predictions from the ids before each one.

Three orders predict the next id:

* order 2: what mostly follows the last two ids where order 1 is wrong;
* order 1: what mostly follows the last id;
* order 0: how often each id comes where both others are wrong.

Each order gets a share of the coder's range.  The shares follow from how often the
orders are right in the same situation, that is, where what they predict is as certain.
All this is counted once for the ids that are coded together, and precedes them.  These are
dealt out to lanes, which are coded side by side, one id of each at a time, so that numpy
handles them together.

The coder is an asymmetric numeral system: a lane is one large number, from which ids
are taken in order, and to which they are therefore added from the last to the first.
Whenever a lane's number gets too long, its lower half moves to a list that all lanes share.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024  # ids of a lane at most
LANES = 4096  # coded side by side at most
PAIRS = 1 << 16  # places for what follows two ids
TIMES, PART = 4, 1 / 10  # how often an id has to follow, and in which part of all cases, to be worth its place
SITUATIONS = 16
SHARE_BITS, ROOM_BITS, WORD = 12, 19, 32
LEAST = 1 << SHARE_BITS + ROOM_BITS  # of a lane's number while ids are taken from it
SHARES, ROOM = 1 << SHARE_BITS, 1 << ROOM_BITS  # ROOM also bounds the vocabulary


def _pair(last2: np.ndarray, last1: np.ndarray) -> np.ndarray:
    """The place of two ids."""
    return last2 * 1213 + last1 * 7 & PAIRS - 1


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Where each different number starts."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _followers(before: np.ndarray, ids: np.ndarray, size: int, vocabulary: int) -> np.ndarray:
    """The most frequent id after each of ``size`` contexts, or -1 if none came often."""
    both = before.astype(np.min_scalar_type(size * vocabulary))
    both *= both.dtype.type(vocabulary)
    both += ids.astype(both.dtype)
    both.sort()
    first = _changes(both)
    times, both = np.diff(first, append=len(both)), both[first]
    often = times >= TIMES
    context, after = np.divmod(both[often].astype(np.int64), vocabulary)
    best, first = np.full(size, -1, np.int32), _changes(context)
    if len(first):
        best[context[first]] = np.maximum.reduceat(times[often] << ROOM_BITS | after, first) & ROOM - 1
    return best


def _with_certainty(best: np.ndarray, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``id << 2 | certainty`` for each context, the certainty being 1 to 3; 0 where nothing is predicted."""
    right = np.bincount(before[best.take(before) == ids], minlength=len(best))
    part = right / np.maximum(np.bincount(before, minlength=len(best)), 1)
    return np.where(part < PART, 0, (best << 2) + 1 + (part > 0.25) + (part > 0.6)).astype(np.int32)


def _parts(counts: np.ndarray, whole: int) -> np.ndarray:
    """Deal out ``whole`` along the last axis in proportion to the counts; whatever has been counted gets 1 at least."""
    some = counts > 0
    spare = whole - some.sum(-1, keepdims=True)
    return some + counts * spare // np.maximum(counts.sum(-1, keepdims=True), 1)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, -1) - sizes


def _shape(ids: int) -> tuple[int, int]:
    """How many lanes so many ids are dealt out to, and the ids of each."""
    lanes = -(-ids // BLOCK)
    return lanes, -(-ids // lanes)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers of which most are 0."""
    places = np.flatnonzero(numbers)
    return zlib.compress(np.append(np.diff(places, prepend=0), numbers[places]).astype("<u4").tobytes())


def _unpack(data: bytes, size: int) -> np.ndarray:
    gaps, some = np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64).reshape(2, -1)
    numbers = np.zeros(size, np.int64)
    numbers[np.cumsum(gaps)] = some
    return numbers


def encode_ids(ids: np.ndarray, vocabulary: int) -> list[tuple[int, bytes]]:
    """Code ids below ``vocabulary``: (number of ids, bytes) of what all lanes share, which has no ids, and of the lanes."""
    if vocabulary > ROOM:
        raise ValueError(f"a vocabulary may have {ROOM} ids at most")
    if not len(ids):
        return []
    lanes, steps = _shape(len(ids))
    # The last lane is filled up with ids from the start.
    values = np.ascontiguousarray(np.resize(ids.astype(np.int32, copy=False), (lanes, steps)).T)
    before = np.zeros((steps + 2, lanes), np.int32)
    before[2:] = values
    value, last1, pair = values.ravel(), before[1:-1].ravel(), _pair(before[:-2], before[1:-1]).ravel()
    best = _followers(last1, value, vocabulary, vocabulary)
    after1 = _with_certainty(best, last1, value)
    missed = best.take(last1) != value
    after2 = _with_certainty(_followers(pair[missed], value[missed], PAIRS, vocabulary), pair, value)
    seen2, seen1 = after2.take(pair), after1.take(last1)
    situation = (seen2 & 3) << 2 | seen1 & 3
    order = np.where(seen2 >> 2 == value, np.uint8(2), seen1 >> 2 == value)
    cases = situation.astype(np.uint8) * np.uint8(3) + order
    # One part stays free, so that a share is never the whole.
    shares = _parts(np.bincount(cases, minlength=SITUATIONS * 3).reshape(-1, 3), SHARES - 1).ravel()
    room = _parts(np.bincount(value[order == 0], minlength=vocabulary), ROOM)
    shared = _pack(np.concatenate([shares, room, after1, after2]))
    share, share_start = shares.astype(np.uint64), _starts(shares.reshape(-1, 3)).ravel().astype(np.uint64)
    # Ids that were foreseen take all the room, which leaves the number as it is.
    size, start = np.append(room, ROOM).astype(np.uint64), np.append(_starts(room), 0).astype(np.uint64)
    unforeseen = np.where(order == 0, value, vocabulary).reshape(steps, lanes)

    number, words = np.full(lanes, LEAST, np.uint64), []
    for value, case in zip(unforeseen[::-1], cases.reshape(steps, lanes)[::-1]):
        part0, part = size.take(value), share.take(case)
        full = np.flatnonzero(number >= part * part0 << np.uint64(WORD))
        long = number.take(full)
        words.append(long.astype("<u4"))
        number[full] = long >> np.uint64(WORD)
        times = number // part0
        number = (times << np.uint64(ROOM_BITS)) + (number - times * part0) + start.take(value)
        times = number // part
        number = (times << np.uint64(SHARE_BITS)) + (number - times * part) + share_start.take(case)
    return [(0, shared), (len(ids), number.astype("<u8").tobytes() + np.concatenate(words[::-1]).tobytes())]


def decode_ids(blocks: list[tuple[int, bytes]], vocabulary: int) -> np.ndarray:
    """The ids that were coded together."""
    if not blocks:
        return np.empty(0, np.int32)
    (_, shared), (count, data) = blocks
    ends = np.cumsum([SITUATIONS * 3, vocabulary, vocabulary, PAIRS])
    shares, size, after1, after2, _ = np.split(_unpack(shared, ends[-1]), ends)
    shares = shares.reshape(-1, 3)
    if size.sum() > ROOM or (shares.sum(1) >= SHARES).any():
        raise ValueError("the numbers that lanes share are damaged")
    share, share_start, start = shares.ravel(), _starts(shares).ravel(), _starts(size)
    after1, after2 = after1.astype(np.int32), after2.astype(np.int32)
    # The case of each part of a situation's range, and the id of each part of order 0's.
    case_at = np.zeros((SITUATIONS, SHARES), np.uint8)
    for situation, row in enumerate(shares):
        case_at[situation, : row.sum()] = np.repeat(np.arange(3) + situation * 3, row)
    case_at, order_of = case_at.ravel(), np.arange(SITUATIONS * 3, dtype=np.uint8) % 3
    id_at = np.zeros(ROOM, np.int32)
    id_at[: size.sum()] = np.repeat(np.arange(vocabulary, dtype=np.int32), size)

    lanes, steps = _shape(count)
    number, words, at = np.frombuffer(data, "<i8", lanes), np.frombuffer(data, "<u4", offset=lanes * 8), 0
    values, last1 = np.empty((steps, lanes), np.int32), np.zeros(lanes, np.int32)
    last2 = last1
    for value in values:
        seen2, seen1 = after2.take(_pair(last2, last1)), after1.take(last1)
        situation = (seen2 & 3) << 2 | seen1 & 3
        part = number & SHARES - 1
        case = case_at.take((situation << SHARE_BITS) + part)
        number = share.take(case) * (number >> SHARE_BITS) + part - share_start.take(case)
        order = order_of.take(case)
        part = number & ROOM - 1
        unforeseen = id_at.take(part)
        rest = size.take(unforeseen) * (number >> ROOM_BITS) + part - start.take(unforeseen)
        number = np.where(order == 0, rest, number)
        value[:] = np.where(order == 0, unforeseen, np.where(order == 2, seen2, seen1) >> 2)
        short = np.flatnonzero(number < LEAST)
        number[short] = (number.take(short) << WORD) + words[at : at + len(short)]
        at += len(short)
        last2, last1 = last1, value
    return values.T.ravel()[:count]
