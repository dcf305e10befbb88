"""Fingerprints and groups against a plain bit count and all pairs."""

import numpy as np
import pytest
import xxhash

from citypulse.llm.graph import connected_components
from citypulse.llm.near_duplicates import golay_keys, link_fingerprints, near_duplicate_groups, text_fingerprint

ROWS = "doc_id long, text string, print string, key long, component_id string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Least id reachable over pairs of at most three differing bits."""
    ids = list(prints)
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and least[a] > least[b]:
                    least[a], changed = least[b], True
    return least


def test_groups_equal_all_pairs(spark):
    base = " ".join(f"word{i} Number{i % 7}" for i in range(300))
    texts = [base, base, base + " end", base.upper(), base.replace("word7 ", "other "), None, "", " \t ", "one", "one two", "ONE  two",
             "a b c", "Ünï Ö x y z", "x y z w", base * 40, base * 40 + " more"]
    rows = [(i * 3 + 5, t, "p", i, "c") for i, t in enumerate(texts)]
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(spark.createDataFrame(rows, ROWS)).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "something else entirely here")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 1), (1, 1), (2, 2), (None, 1)]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], ROWS)).collect() == []


def test_every_pair_within_three_bits_shares_a_key():
    random = np.random.default_rng(1)
    a = random.integers(0, 1 << 63, 3000).astype(np.uint64)
    flips = np.zeros_like(a)
    for _ in range(3):
        flips |= np.uint64(1) << random.integers(0, 64, len(a)).astype(np.uint64)
    sets = []
    for prints in (a, a ^ flips):
        keys = [set() for _ in a]
        for at, key in zip(*golay_keys(prints)):
            keys[at].add(int(key))
        sets.append(keys)
    assert all(x & y for x, y in zip(*sets))


def test_groups_of_linked_fingerprints_equal_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.integers(0, 1 << 62, 12)
    prints = sorted({int(c) ^ sum(1 << int(b) for b in random.integers(0, 62, 4)) for c in centres for _ in range(25)})
    links = link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {p: roots.get(p, p) for p in prints} == plain_groups({p: p for p in prints})


def test_distances_beyond_the_keys_are_refused(spark):
    with pytest.raises(ValueError):
        link_fingerprints(spark.createDataFrame([(1,)], "print long"), 4)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (9, 7)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}}


def test_long_text_counts_every_shingle():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)
