"""Periodic runs against plain enumeration of all periods."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from citypulse.llm.periodic_runs import collapse, find_runs, periodic_runs
from citypulse.llm.queries import repeated_runs


def runs_by_enumeration(words, min_length, min_exponent):
    """For every period, the longest stretches that keep it; of equal stretches the smallest period."""
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, min_exponent * period):
                found.setdefault((start, length), period)
            start = end + 1 if end == start else end
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng):
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.6:
        at, period = rng.randrange(len(words)), rng.randint(1, 6)
        words[at:at] = (words[at : at + period] * 12)[: rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("min_length, min_exponent", [(6, 4), (3, 3), (12, 5)])
def test_equals_enumeration(min_length, min_exponent):
    rng = random.Random(min_length)
    for _ in range(500):
        texts = [random_words(rng) for _ in range(rng.randint(1, 5))]
        want = [runs_by_enumeration(words, min_length, min_exponent) for words in texts]
        assert find_runs(texts, min_length, min_exponent) == want


def test_long_texts():
    assert find_runs([[b"na"] * 300_000]) == [[(0, 300_000, 1)]]
    period = [b"%d" % i for i in range(50_000)]
    assert find_runs([period * 4, period * 3]) == [[(0, 200_000, 50_000)], []]


def test_two_periods_are_refused():
    with pytest.raises(ValueError):
        find_runs([[b"a"] * 9], min_exponent=2)


def test_collapse_keeps_one_period_of_overlapping_runs():
    words = b"a b a b a b a b a a a a a a c".split()
    runs = find_runs([words])[0]
    assert runs == [(0, 9, 2), (8, 6, 1)]
    assert collapse(words, runs) == b"a b c"


def test_odd_texts_and_columns(spark):
    texts = [None, "", " \t\n", "a " * 5, "a " * 6, "x\xa0y\u2003z " * 8, "B b " * 9, "B b " * 9]
    table = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, words int")
    found = {r["doc_id"]: r["found"] for r in table.select("doc_id", periodic_runs(F.col("text")).alias("found")).collect()}
    got = [([tuple(run) for run in found[i]["runs"]], found[i]["words"], found[i]["collapsed"]) for i in range(len(texts))]
    pair = ([(0, 18, 2)], 18, "B b")
    assert got == [
        ([], 0, ""), ([], 0, ""), ([], 0, ""), ([], 5, "a a a a a"), ([(0, 6, 1)], 6, "a"),
        ([(0, 8, 1)], 8, "x\xa0y\u2003z"), pair, pair,
    ]
    assert repeated_runs(table.limit(0)).count() == 0


def test_report(spark):
    words = ("p q " * 5 + "x " * 10 + "end").split()
    row = repeated_runs(spark.createDataFrame([(3, " ".join(words)), (4, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(row[0]) == (3, 2, 0, 10, 2, 5000, sha("0,10,2\n10,10,1\n"), sha("p q x end"))
    assert tuple(row[1]) == (4, 0, None, None, None, None, sha(""), sha(""))
