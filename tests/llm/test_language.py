"""Language identification: accuracy on documents that were held out, and odd texts."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from citypulse.llm.language import UNKNOWN, learn_profiles, least_known_score, ngrams, predict_language


def test_held_out_accuracy(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("held_out", F.col("doc_id") % 3 == 1)
    profiles = learn_profiles(docs.where("not held_out"))
    judged = docs.where("held_out").select("lang", predict_language(F.col("text"), profiles).alias("judged"))
    right, total = judged.agg(F.sum((F.col("lang") == F.col("judged.lang")).cast("int")), F.count("*")).first()
    assert right / total > 0.97


def test_odd_texts(spark):
    taught = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("12 34", "fr"), ("no label", None), ("", "de")]
    profiles = learn_profiles(spark.createDataFrame(taught, "text string, lang string"))
    assert profiles.languages == ("de", "en")
    asked = [(None,), ("",), ("123 !?",), ("🙂",), ("the dog",), ("die Katze",), ("the dog " * 50_000,), ("日本語",)]
    rows = spark.createDataFrame(asked, "text string").select(predict_language(F.col("text"), profiles).alias("j")).collect()
    assert [r["j"]["lang"] for r in rows][:7] == [UNKNOWN] * 4 + ["en", "de", "en"]
    assert all(0 <= r["j"]["score"] <= 1 for r in rows)


def test_least_score_comes_from_all_labelled_texts(spark):
    random, words = np.random.default_rng(3), {"en": "the cat and dog with some other things".split(), "de": "der Hund und die Katze mit anderen Dingen".split()}
    rows = [(" ".join(random.choice(words[lang], 4)), lang) for lang in words for _ in range(12_500)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    profiles = learn_profiles(docs)
    near = np.array([profiles.closeness(text)[:: 1 if lang == "de" else -1] for text, lang in rows])  # the own language first
    own, other = np.sort(near[:, 0])[24], np.sort(near[:, 1])[23_749]
    assert least_known_score(docs, profiles) == min(own, (own + other) / 2)


def test_nothing_learned(spark):
    profiles = learn_profiles(spark.createDataFrame([], "text string, lang string"))
    row = spark.createDataFrame([("words",)], "text string").select(predict_language(F.col("text"), profiles).alias("j")).first()
    assert tuple(row["j"]) == (UNKNOWN, 0.0)


def test_ngrams_equal_plain_counts():
    text = "Der Hund, der -- bellt! Ärger 3x"
    plain = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    want = Counter(plain[i : i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1))
    want = {g: n for g, n in want.items() if g != " " and not (len(g) == 3 and g[1] == " ")}
    grams, counts = ngrams(text)
    def spelled(gram):
        letters = []
        while gram:
            letters.append(chr(gram & (1 << 21) - 1))
            gram >>= 21
        return "".join(reversed(letters))
    assert dict(zip(map(spelled, grams.tolist()), counts.tolist())) == want
    assert np.all(np.diff(grams) > 0)
