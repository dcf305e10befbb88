"""Benchmark items in documents: planted copies with and without edits, against plain edit distance."""

import random

import pytest

from citypulse.llm.decontamination import MAX_EDITS, contained_items, contaminated, edit_distance_within, plain_text

DOCS, ITEMS = "doc_id long, text string, item string, key long, id long", "item_id long, text string, doc_id string"


def made_words(source, count):
    return " ".join("".join(source.choices("etaoinshrdlu", k=source.randint(2, 9))) for _ in range(count))


def edited(source, text, edits):
    for _ in range(edits):
        at = source.randrange(len(text))
        text = text[:at] + source.choice(["", text[at] + "x", "y"]) + text[at + 1 :]
    return text


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_distance_equals_the_full_table():
    source = random.Random(3)
    for _ in range(200):
        item = "".join(source.choices("abc", k=source.randint(1, 80))).encode()
        text = "".join(source.choices("abc", k=source.randint(0, 120))).encode()
        assert edit_distance_within(item, text) == plain_distance(item, text)


@pytest.fixture(scope="module")
def items():
    source = random.Random(5)
    return [(i, made_words(source, source.randint(13, 60)), "d") for i in range(150)]


def test_exact_copies_are_found_and_clean_documents_left_alone(spark, items):
    source = random.Random(6)
    docs = []
    for i, text, _ in items:
        copy = text.upper().replace(" ", ",\n", 3)
        docs.append((i, f"{made_words(source, source.randint(0, 300))} {copy} {made_words(source, source.randint(0, 300))}", "i", 0, 0))
        docs.append((1000 + i, made_words(source, 300), "i", 0, 0))
    docs += [(5000, None, None, None, None), (5001, "", "", 0, 0), (5002, items[0][1] * 2, "i", 0, 0), (5003, made_words(source, 60_000) + " " + items[1][1], "i", 0, 0)]
    found = contained_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(map(tuple, found)) == [*((i, i, 0) for i, *_ in items), (5002, 0, 0), (5003, 1, 0)]


def test_edited_copies_are_found(spark, items):
    source = random.Random(7)
    docs = [(i, f"{made_words(source, 50)} {edited(source, t, len(t) // 20)} {made_words(source, 50)}", "i", 0, 0) for i, t, _ in items]
    found = {(r[0], r[1]): r[2] for r in contained_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()}
    assert all(a == b for a, b in found)
    assert len(found) >= 0.9 * len(items)
    for (i, _), edits in found.items():
        assert edits == edit_distance_within(plain_text(items[i][1]), plain_text(docs[i][1])) <= MAX_EDITS * len(items[i][1])


@pytest.mark.parametrize("percent", [10, 15, 20])
def test_copies_with_many_edits_are_found(spark, items, percent):
    source = random.Random(percent)
    docs = [(i, f"{made_words(source, 50)} {edited(source, t, len(t) * percent // 100)} {made_words(source, 50)}", "i", 0, 0) for i, t, _ in items]
    # Edits that join or split words can add up to more than allowed.
    within = {i for (i, t, _), d in zip(items, docs) if edit_distance_within(plain_text(t), plain_text(d[1])) <= MAX_EDITS * len(plain_text(t))}
    found = {r[0] for r in contained_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect() if r[0] == r[1]}
    assert found <= within and len(found) >= 0.97 * len(within), len(found) / len(within)


def test_short_items_are_found_as_whole_words(spark):
    short = [(1, "Who was Ada?", "d"), (2, "7 x 8", "d"), (3, "Why?", "d"), (4, "...", "d"), (5, "an uncharacteristically long", "d"), (6, "So", "d")]
    texts = ["who was ada", "So: who was\nAda, then?", "who was adam", "it is 7 X 8", "17 x 8", "tell me why", "whys", "...", "an uncharacteristically long one", "who was eda"]
    found = contained_items(spark.createDataFrame([(i, t, "i", 0, 0) for i, t in enumerate(texts)], DOCS), spark.createDataFrame(short, ITEMS))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0), (1, 1, 0), (1, 6, 0), (3, 2, 0), (5, 3, 0), (8, 5, 0)]


def test_repeated_rows_and_empty_tables(spark, items):
    item_table = spark.createDataFrame([*items[:3], items[0], (None, None, None), (9, "too short", "d")], ITEMS)
    docs = spark.createDataFrame([(7, items[0][1], "i", 0, 0)] * 3, DOCS)
    assert [tuple(r) for r in contaminated(docs, item_table).collect()] == [(7,)]
    assert contained_items(docs.limit(0), item_table).collect() == []
    assert contained_items(docs, item_table.limit(0)).collect() == []
