"""Near-duplicate texts by SimHash fingerprints, searched with Golay-code keys.

The binary Golay code of length 23 puts every 23-bit word within three flips of
exactly one of its 4,096 codewords.  Decoding a word and its 23 one-flip
neighbours yields one or six codewords, and two words at most two flips apart
always share one of them: a word between them lies within one flip of both.

A 64-bit fingerprint is cut into four blocks of 16 bits.  Of three differing
bits, one block at least has none, and for one such block the 23 bits after it
(cyclically) hold two at most.  So fingerprints within three bits always agree
on a key made of a block's exact 16 bits and a codeword of the following 23.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.graph import connected_components, materialize

GOLAY_GENERATOR = 0b101011100011  # generator polynomial of the (23, 12) code
MAX_DISTANCE = 3  # bits that the keys below are made for
SHINGLE_SEED = 42
BLOCK = 1 << 16  # shingles counted at a time, so long texts need bounded memory


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text, as a signed 64-bit integer.

    Words are runs of non-blank characters with A-Z lower-cased; a text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    ones, total = np.zeros(64, np.int64), 0
    while digests := b"".join(map(xxhash.xxh64_digest, islice(shingles, BLOCK), repeat(SHINGLE_SEED))):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each text as a long; NULL and blank texts give zero."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t, shingle_words) for t in texts.to_pylist()), pa.int64())

    return of(text)


@lru_cache(1)
def golay_decoder() -> np.ndarray:
    """For each 23-bit word, the 12 message bits of its nearest codeword."""
    messages = np.arange(1 << 12, dtype=np.int64)
    codewords = np.zeros_like(messages)
    for i in range(12):
        codewords ^= np.where(messages >> i & 1, GOLAY_GENERATOR << i, 0)
    table = np.zeros(1 << 23, np.int16)
    flips = chain.from_iterable(combinations(range(23), n) for n in range(4))
    for places in flips:
        table[codewords ^ sum(1 << p for p in places)] = messages
    return table


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search keys of unsigned 64-bit fingerprints: (position in the input, key) pairs."""
    decoder = golay_decoder()
    around = np.array([0, *(1 << i for i in range(23))], np.int64)
    places, keys = [], []
    for block in range(4):
        turned = fingerprints >> np.uint64(16 * block)
        if block:
            turned = turned | fingerprints << np.uint64(64 - 16 * block)
        exact = (turned & np.uint64(0xFFFF)).astype(np.int64)
        word = (turned >> np.uint64(16) & np.uint64(0x7FFFFF)).astype(np.int64)
        near = np.sort(decoder[word[:, None] ^ around], axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        at, column = np.nonzero(new)
        places.append(at)
        keys.append((block << 28) + (exact[at] << 12) + near[at, column])
    return np.concatenate(places), np.concatenate(keys)


def _keyed(frames):
    for frame in frames:
        prints = frame["print"].to_numpy()
        at, keys = golay_keys(prints.view(np.uint64))
        yield pd.DataFrame({"key": keys, "print": prints[at]})


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``max_distance`` (up to 3) bits apart.

    ``prints`` has one column ``print`` without repeats.  A fingerprint has at
    most 43,744 others within three bits, so links grow in proportion to the
    distinct fingerprints whatever the number of copies.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find up to {MAX_DISTANCE} differing bits, not {max_distance}")
    keyed = prints.mapInPandas(_keyed, "key long, print long")
    left = keyed.select("key", F.col("print").alias("a"))
    right = keyed.select("key", F.col("print").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.join(right, "key").where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``max_distance`` bits.

    Returns ``(<id_col>, fingerprint, component_id)`` with one row per input row:
    the fingerprint as 16 hex digits and the least id of the row's group.  NULL
    and blank texts have fingerprint zero and are linked like any other.  Other
    columns are ignored; an empty table gives an empty result.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")))
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    roots = connected_components(link_fingerprints(distinct.select("print"), max_distance))
    # Only fingerprints with copies or links need a group; the rest stand alone.
    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left").where("n > 1 or root is not null")
    grouped = grouped.select("print", "least", F.coalesce("root", "print").alias("root"))
    first = grouped.groupBy("root").agg(F.min("least").alias("component"))
    groups = grouped.join(first, "root").select("print", "component")
    return prints.join(groups, "print", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "id").alias("component_id"),
    )
