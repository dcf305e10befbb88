"""Token ids and decoded texts against the tokenizers library."""

import os
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citypulse.llm.tokens import MergeAutomaton, WordTokenizer, decode, encode, read_definition

ODD = [
    None, "", " ", "\n\t ", "a", "Hello, World!", "it's I'LL we've", "x" * 5000, "ab" * 3000, "1234567", "naïve café ÀÉ",
    "é combining", "ΑΣ ΣΑΣ", "İstanbul ı", " nbsp em", "日本語テキスト", "🙂🙂👍🏽", "<|endoftext|> in text", "<|STARTOFTEXT|>",
    "a<|endoftext|>b", "tab\tand\r\nline", "\x00\x01 control", "a​b", "ﬁ ligature", "…—“quotes”", "don't'S", "\x1c\x1d\x85 odd blanks", "Ǆ ǅ ß ẞ",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def compare(docs, path):
    definition = read_definition(path)
    tokens = docs.select("text", encode(F.col("text"), definition).alias("tokens"))
    rows = tokens.select("text", "tokens", decode(F.col("tokens"), definition).alias("decoded")).collect()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    for row, want in zip(rows, library.encode_batch([r["text"] or "" for r in rows], add_special_tokens=False)):
        assert list(row["tokens"]) == want.ids, row["text"]
        assert row["decoded"] == library.decode(want.ids, skip_special_tokens=False), row["text"]


def test_odd_texts(spark, path):
    compare(spark.createDataFrame([(t,) for t in ODD], "text string"), path)


def test_documents(spark, tables, path):
    compare(spark.read.parquet(f"{tables}/documents.parquet"), path)


def test_all_characters(path):
    """Every code point, within a word and alone; which of them are letters differs between versions of Unicode."""
    library, own = Tokenizer.from_file(path), WordTokenizer(read_definition(path))
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 20_000):
        texts = [f"a{c}b {c}" for c in characters[start : start + 20_000]]
        for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert array("i", own.encode(text)).tolist() == want.ids, text


def test_automaton_spells_words_as_merging_in_order_does():
    merges = [("a", "b"), ("a", "a"), ("ab", "ab"), ("b", "b"), ("aa", "ab"), ("ab", "b"), ("abb", "a")]
    symbols = ["a", "b", *(x + y for x, y in merges)]
    vocabulary = {s: i for i, s in enumerate(dict.fromkeys(symbols))}
    automaton = MergeAutomaton(vocabulary, merges)
    for size in range(1, 12):
        for number in range(1 << size):
            word = "".join("ab"[number >> i & 1] for i in range(size))
            parts = list(word)
            while best := min(((merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges), default=None):
                parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
            assert automaton.encode(word) == [vocabulary[p] for p in parts], word
