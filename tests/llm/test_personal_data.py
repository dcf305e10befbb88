"""Spans of personal data against plain patterns applied by Python.

All addresses and numbers here are made up for the tests.
"""

import re

from citypulse.llm.personal_data import KINDS, LIKELY, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "a@b.c@d.e", "a@b.c_d@e.f", "x.y+z@host, x@host.", "1.2.3.4.5.6.7.8 999.1.1.1 12.34.56.78", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "+1 (555) 010-9999 and +1", "+12345678 +123456789", "Ünï🙂 me@example.org\nnext 10.0.0.255", "0" * 16, "1" * 5000, "a" * 5000 + "@", "@" * 500, "1." * 3000,
    "+1" + " " * 3000, "00000000000000000000000000000000000256.1.1.1", "4111111111111111 4111111111111111", "first@a.b second@c.d " * 50, "٣٣٣٣ 1.2.3.4",
]


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def passes(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in hit.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    found = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def check(docs, **options):
    rows = personal_spans(docs, **options).select("text", "found").collect()
    for text, found in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in found if s["kind"] != LIKELY] == plain_spans(text), text
    return rows


def test_odd_texts(spark):
    check(spark.createDataFrame([(t, "x", "y") for t in TEXTS], "text string, span string, label string"))


def test_many_matches_in_long_texts(spark):
    """The work follows the length of a text: a hundred thousand numbers take seconds."""
    numbers = ", ".join(str(i * 7919**3 % 10 ** (1 + i % 13)) for i in range(100_000))
    check(spark.createDataFrame([(numbers,), ("a@b.c +12345678901 1.2.3.4 x " * 3000,)], "text string"))


def test_documents(spark, tables):
    rows = check(spark.read.parquet(f"{tables}/documents.parquet"))
    for _, found in rows:
        certain = [s for s in found if s["kind"] != LIKELY]
        for likely in (s for s in found if s["kind"] == LIKELY):
            assert all(likely["end"] <= s["start"] or s["end"] <= likely["start"] for s in certain)


def test_trees_tell_telephone_numbers_from_others(spark):
    made = [(f"please call tel +49 30 {1000000 + 7919 * i} today",) for i in range(400)]
    made += [(f"see version 2{1000000 + 7919 * i} of page",) for i in range(400)]
    made += [(f"write to person{i}@example.org today",) for i in range(200)]
    asked = [("please call tel 030 555 1234 today",), ("see version 21234567 of page",), ("write to someone (at) example (dot) org today",)]
    rows = personal_spans(spark.createDataFrame(made + asked, "text string")).collect()
    found = {r["text"]: [s["kind"] for s in r["found"]] for r in rows}
    assert found[asked[0][0]] == found[asked[2][0]] == [LIKELY]
    assert found[asked[1][0]] == []
    assert all(kinds == ["phone"] for text, kinds in found.items() if "+49" in text)


def test_trees_learn_from_all_texts(spark):
    """Few examples among many other texts are enough."""
    made = [(f"please call tel +49 30 {1000000 + 7919 * i} today",) for i in range(60)]
    made += [(f"see version 2{1000000 + 7919 * i} of page",) for i in range(110)]
    asked = [("please call tel 030 555 1234 today",), ("see version 21234567 of page",)]
    rows = personal_spans(spark.createDataFrame(made + [("plain words",)] * 12_000 + asked, "text string")).collect()
    found = {r["text"]: [s["kind"] for s in r["found"]] for r in rows}
    assert found[asked[0][0]] == [LIKELY] and found[asked[1][0]] == []


def test_empty_table(spark):
    assert personal_spans(spark.createDataFrame([], "text string")).collect() == []
