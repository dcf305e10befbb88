"""Removal of widespread lines against exact sets of sites."""

from collections import defaultdict

from citypulse.llm.boilerplate import remove_widespread_lines

ROWS = "doc_id long, text string, source string, line string, site string"
NOTE, MENU, RARE = "All rights reserved by the publisher.", "Home | News | Contact | Imprint", "A line that three sites share only."


def plain(rows, min_sites=10, min_chars=20):
    sites, first = defaultdict(set), {}
    for number, text, site in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        for place, line in enumerate((text or "").split("\n")):
            line = line.strip(" ")
            if len(line) >= min_chars:
                first.setdefault(line, (number, place))
                sites[line].update({site} - {None})
    kept = {}
    for number, text, _ in rows:
        lines = [
            (line, (number, place)) for place, line in enumerate((text or "").split("\n"))
            if len(sites[line.strip(" ")]) < min_sites or first[line.strip(" ")] == (number, place)
        ]
        kept[number] = (None if text is None else "\n".join(line for line, _ in lines), (text or "").count("\n") + 1 - len(lines))
    return kept


def compare(spark, rows):
    docs = spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], ROWS)
    cleaned = remove_widespread_lines(docs, count_col="n_removed")
    assert cleaned.columns == [*docs.columns, "n_removed"]
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in cleaned.collect()} == plain(rows)


def test_lines_near_and_far_from_the_threshold(spark):
    rows = [(i, f"Own words of document number {i}.\n  {NOTE} \nshort\n{NOTE}", f"site{i % 12}") for i in range(40)]
    rows += [(100 + i, f"{MENU}\n\nbody {i}", f"site{i}") for i in range(9)]  # nine sites: stays
    rows += [(200 + i, f"{RARE}\nbody {i}", f"site{i % 3}") for i in range(60)]
    rows += [(300 + i, "The tenth site decides about this line.", f"site{i}") for i in range(10)]
    rows += [(400, None, "site1"), (401, "", None), (402, NOTE, None), (403, "\n\n\n", "site2"), (404, f"{NOTE}\n" * 3000, "site3")]
    compare(spark, rows)


def test_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    rows = [tuple(r) for r in docs.collect()]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_widespread_lines(docs, count_col="n_removed").collect()}
    assert got == plain(rows)
    assert sum(n for _, n in got.values()) > 0


def test_repeated_rows_stay_as_many(spark):
    docs = spark.createDataFrame([(1, f"{NOTE}\nbody", f"site{i}") for i in range(12)] + [(None, NOTE, "a")], "doc_id long, text string, source string")
    assert remove_widespread_lines(docs).count() == 13


def test_empty_table(spark):
    assert remove_widespread_lines(spark.createDataFrame([], ROWS)).collect() == []
