"""Merging the words of many texts together gives what the tokenizers library gives."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citypulse.llm import queries, token_merging
from citypulse.llm.token_merging import LONG, MergeTokenizer
from citypulse.llm.tokens import read_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
TEXTS = [
    "", " ", "a", "  two\n\tlines \r\n", "aaaaaa aaaaa aaa!!!!!! ....", "don't THEY'LL 's 12ab34", "ΣΑΣ É é İ H̱ ß",
    "“quoted” — Աա 漢字 😀", "x" * (LONG + 1) + " " + "-" * 300, "word " * 500,
]


@pytest.fixture(scope="module")
def tokenizer():
    return MergeTokenizer(read_definition(PATH))


def expected(texts):
    library = Tokenizer.from_file(PATH)
    return [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_same_ids_as_the_library(tokenizer):
    draw = random.Random(0)
    letters = "aaeinorst.,'-019 \n\téüßñЖя"
    texts = TEXTS + ["".join(draw.choices(letters, k=draw.randrange(80))) for _ in range(2000)]
    assert tokenizer.encode_all(pa.array(texts)).to_pylist() == expected(texts)
    assert tokenizer.encode_all(pa.array(texts).slice(3, 5)).to_pylist() == expected(texts[3:8])
    assert tokenizer.encode_all(pa.array([], pa.string())).to_pylist() == []


def test_each_text_by_itself(tokenizer):
    texts = [*TEXTS, "letters", "Éß Я", "漢字", "a-b", "x" * (LONG + 1)]
    assert [tokenizer.encode_all(pa.array([text])).to_pylist() for text in texts] == [[ids] for ids in expected(texts)]


def test_letters_alone_are_not_split(tokenizer, monkeypatch):
    class Words:
        seen = []

        def findall(self, text, found=tokenizer._words.findall):
            self.seen.append(text)
            return found(text)

    monkeypatch.setattr(tokenizer, "_words", Words())
    tokenizer.encode_all(pa.array(["the cat, the dog"]))
    assert Words.seen == ["cat,"]


def test_special_tokens(tokenizer):
    texts = ["one<|endoftext|>two", "<|startoftext|> <|endoftext|", "plain"]
    assert tokenizer.encode_all(pa.array(texts)).to_pylist() == expected(texts)


def test_each_different_word_is_merged_once(tokenizer, monkeypatch):
    merged, merge = [], MergeTokenizer.merge
    monkeypatch.setattr(MergeTokenizer, "merge", lambda self, words: merged.extend(words.to_pylist()) or merge(self, words))
    tokenizer.encode_all(pa.array(["the cat, the dog", "The dog. the cat!"] * 50))
    assert sorted(merged) == sorted({"the", "cat", "dog", ",", ".", "!", " "})


def test_an_end_follows_each_text(monkeypatch):
    monkeypatch.setattr(token_merging, "TOGETHER", 1000)
    parts = list(token_merging.encode_together(pa.array([*TEXTS, None]), read_definition(PATH), 2))
    assert len(parts) > 1
    assert [ids for part in parts for ids in part.to_pylist()] == [[*ids, 2] for ids in [*expected(TEXTS), []]]
