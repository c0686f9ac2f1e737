from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from balancete.llm.token_counts import WordTokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as file:
        return WordTokenCounter(file.read(), remembered_words=40_000)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "▁", "a▁b", "▁▁a", "\n", "a\nb", "a \n b", "<s> </s> <unk> <0x0A>", "\x00", "日本語 テキスト", "é é", "x" * 5000, "word " * 3000]


def test_odd_texts(counter, library):
    assert counter.count(ODD) == [len(library.encode(text)) for text in ODD]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n▁aeinst.<>/"), st.characters(codec="utf-8")), max_size=40)))
def test_counts_equal_the_library(texts):
    with open(MODEL, "rb") as file:
        test_counts_equal_the_library.counter = getattr(test_counts_equal_the_library, "counter", None) or (
            WordTokenCounter(file.read()),
            sentencepiece.SentencePieceProcessor(model_file=MODEL),
        )
    counter, library = test_counts_equal_the_library.counter
    assert counter.count(texts) == [len(library.encode(text)) for text in texts]


def test_most_words_are_proven_single_tokens(counter, library):
    assert len(counter.single_tokens) > 10_000
    assert all(len(library.encode(word)) == 1 for word in list(counter.single_tokens)[:500] if word)


def test_null_text_and_clashing_column(documents, library):
    table = documents([(1, None), (2, ""), (3, "one two three")]).withColumnRenamed("n_chars", "n_tokens")
    counts = {r.doc_id: r.n_tokens for r in count_tokens(table, MODEL).collect()}
    assert counts == {1: 0, 2: 0, 3: len(library.encode("one two three"))}


def test_long_words_are_counted_but_not_remembered(counter, library):
    texts = [str(i) * 500 + " short " + "水" * 300 + str(i) for i in range(20)]
    assert counter.count(texts) == [len(library.encode(text)) for text in texts]
    assert max(map(len, set(counter.known) - set(counter.single_tokens))) <= 32


def test_empty_table_and_repeated_rows(documents):
    assert count_tokens(documents([]), MODEL).count() == 0
    assert [r.n_tokens for r in count_tokens(documents([(1, "one two")] * 3), MODEL).collect()] == [2, 2, 2]
