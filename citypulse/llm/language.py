"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A document's
own list is compared with each profile by out-of-place distance: for each
n-gram, how many places apart it stands in the two lists.  N-grams of one to
three letters are packed into integers, 21 bits a letter; a blank stands for any
run of other characters, so the n-grams know where words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNKNOWN = "und"
COUNTED_TOGETHER = 500_000  # characters


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the whole text and how often each occurs; none without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letter = np.concatenate([[False], _letters()[points], [False]])
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # of each run of other characters, the last one
    keep[-1] |= letter[-2] if len(letter) > 1 else False
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code = np.where(letter, np.concatenate([[0], points, [0]]), 0x20)[keep].astype(np.int64)
    blank = code == 0x20
    pairs = code[:-1] << 21 | code[1:]
    triples = (pairs[:-1] << 21 | code[2:])[~blank[1:-1]]
    return np.unique(np.concatenate([code[~blank], pairs, triples]), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties by code."""
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of n-grams in each language; a missing n-gram has rank ``size``."""

    languages: tuple[str, ...]
    grams: np.ndarray  # sorted
    ranks: np.ndarray  # one row per n-gram, one column per language
    size: int

    def closeness(self, text: str | None) -> np.ndarray:
        """How near each language is: 1 for an identical profile, 0 for nothing in common; empty without a letter."""
        own = _ranked(*ngrams(text), self.size)
        if not len(own) or not self.languages:
            return np.empty(0)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        apart = np.abs(self.ranks[at] - np.arange(len(own))[:, None])
        distance = np.where(known[:, None] & (self.ranks[at] < self.size), apart, self.size).sum(axis=0)
        return 1 - distance / (self.size * len(own))

    def judge(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness."""
        near = self.closeness(text)
        return (self.languages[near.argmax()], float(near.max())) if len(near) else (UNKNOWN, 0.0)


def learn_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Count the n-grams of all labelled documents and keep each language's ``size`` most frequent.

    Rows without a label or a letter teach nothing.  Only the profiles come to
    the driver: ``size`` n-grams for each language.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # Texts are counted together up to a bounded length, so memory doesn't follow the batch.
            block = frame["text"].str.len().fillna(0).cumsum() // COUNTED_TOGETHER
            for (lang, _), texts in frame.groupby(["lang", block])["text"]:
                grams, counts = ngrams("\n".join(t for t in texts if t))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    counts = labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    rows = top.select("lang", "gram", F.col("place") - 1).toDF("lang", "gram", "place").toPandas()
    languages, column = np.unique(rows["lang"].to_numpy(str), return_inverse=True)
    grams, row = np.unique(rows["gram"].to_numpy(np.int64), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), size)
    ranks[row, column] = rows["place"]
    return LanguageProfiles(tuple(map(str, languages)), grams, ranks, size)


def predict_language(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct ``(lang, score)`` for each whole text; ``und`` with score 0 for NULL or no letter."""

    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        judged = [profiles.judge(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([j[0] for j in judged], pa.string()), pa.array([j[1] for j in judged], pa.float64())],
            ["lang", "score"],
        )

    return of(text)


def least_known_score(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text", lang_col: str = "lang") -> float:
    """The score below which a text is taken to be in none of the learned languages.

    All labelled texts are judged twice: by their own language, and as if it had never
    been learned.  The result lies halfway between what 999 of 1,000 reach with
    their language and what 95 of 100 stay below without it; 0 if there are none to judge.
    """

    @F.arrow_udf("own double, other double")
    def of(texts: pa.Array, langs: pa.Array) -> pa.Array:
        rows = []
        for text, lang in zip(texts.to_pylist(), langs.to_pylist()):
            near = profiles.closeness(text)
            place = profiles.languages.index(lang) if len(near) > 1 and lang in profiles.languages else None
            rows.append({"own": None, "other": None} if place is None else {"own": near[place], "other": np.delete(near, place).max()})
        return pa.array(rows, pa.struct([("own", pa.float64()), ("other", pa.float64())]))

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    judged = labelled.select(of("text", "lang").alias("near"))
    own, other = judged.agg(F.percentile_approx("near.own", 0.001, 100_000), F.percentile_approx("near.other", 0.95, 100_000)).first()
    return 0.0 if own is None else min(own, (own + other) / 2)
