from __future__ import annotations

import os
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from balancete.llm.packing import Mixture, TargetMixture, WordEncoder, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as file:
    ENCODER = WordEncoder(file.read(), remembered_words=50)


def ids(text):
    return np.frombuffer(ENCODER.encode(text), ENCODER.kind).tolist()


@settings(max_examples=400, deadline=None)
@given(
    st.one_of(
        st.text(alphabet=st.characters(max_codepoint=255), max_size=40),
        st.text(alphabet=st.sampled_from("aeſ'’sSTtdreΣσéÉß12²ªµ \n\t.,!%İÍ"), max_size=40),
        st.text(alphabet=st.characters(codec="utf-8"), max_size=30),
    )
)
def test_ids_equal_the_library(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_special_strings_and_long_words():
    for text in ("a <|endoftext|> b", "<|startoftext|>", "x" * 3000, "It's we'll they'd 'tis don''t", ""):
        assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_long_words_are_not_remembered():
    for i in range(20):
        text = str(i) * 500 + " it's " + "水" * 300 + " " + "é" * 200
        assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert max(map(len, [*ENCODER.words, *ENCODER.parts])) <= 32


def test_remembered_parts_are_few():
    encoder = WordEncoder(ENCODER.definition, remembered_words=50)
    for number in range(0, 90, 3):
        encoder.encode(" ".join(f"made{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(number, number + 3)))
        assert len(encoder.parts) <= 25 + 3


def test_each_window_holds_the_mixture():
    mixture = Mixture([70_001, 20_002, 9_999], 128)
    pieces = [np.stack(mixture.cut(q, 0, size)) for q, size in enumerate((70_001, 20_002, 9_999))]
    full = 100_002 // 128
    for queue, share in enumerate((0.7, 0.2, 0.1)):
        taken = np.bincount(pieces[queue][2], weights=pieces[queue][1])[:full]
        assert abs(taken - share * 128).max() < 2.5


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 3000), st.sampled_from([1, 2, 3, 5, 0.7])), min_size=1, max_size=5),
    st.integers(0, 2000),
    st.integers(1, 700),
    st.sampled_from([64, 100]),
)
def test_targets_hold_until_a_queue_is_dry(queues, untargeted, length, window):
    """Every token gets one place, and full windows hold the targets of the queues that are left."""
    tokens, weights = [size for size, _ in queues] + [untargeted], [Fraction(weight) for _, weight in queues] + [Fraction(0)]
    mixture = TargetMixture(tokens, weights, window)
    taken = np.full(-(-sum(tokens) // window) * window, -1)
    for queue, size in enumerate(tokens):
        for start in range(0, size, length):
            begins, lengths, windows, offsets = mixture.cut(queue, start, min(length, size - start))
            assert begins.tolist() == np.cumsum([0, *lengths[:-1]]).tolist()
            assert lengths.sum() == min(length, size - start)
            for number, offset, count in zip(windows, offsets, lengths):
                here = slice(number * window + offset, number * window + offset + count)
                assert (taken[here] == -1).all()
                taken[here] = queue
    assert (taken[: sum(tokens)] >= 0).all()
    left = np.array(tokens)
    for number in range(sum(tokens) // window):
        given = np.bincount(taken[number * window : (number + 1) * window], minlength=len(tokens))
        live = np.where(left > 0, [float(weight) for weight in weights], 0)
        left = left - given
        if live.any() and (left[live > 0] > 2).all():
            assert abs(given - live / live.sum() * window).max() < 3


def test_pack_with_targets(documents):
    rows = [(i, "some words of text " * 5, "abcd"[i % 4]) for i in range(2000)] + [(2000, "x", None)]
    found = pack(documents(rows), PATH, window=256, targets={"a": 3, "b": 1, "d": 0, "absent": 5}).collect()
    check(rows, found, 256)
    share = Counter()
    for r in found:
        if r.sequence_id < 40:
            share[rows[r.id][2]] += r.length
    assert share.keys() == {"a", "b"} and abs(share["a"] - 3 * share["b"]) < 20
    with pytest.raises(ValueError):
        pack(documents(rows), PATH, targets={"a": -1})


def check(rows, found, window):
    by_doc, by_window = {}, {}
    for r in found:
        by_doc.setdefault(r.id, []).append(r)
        by_window.setdefault(r.sequence_id, []).append((r.offset, r.length))
    expected = {i: [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in rows}
    assert by_doc.keys() == expected.keys()
    for i, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]]).tolist()[:-1]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == expected[i]
        assert {r.doc_tokens for r in pieces} == {len(expected[i])}
    assert sorted(by_window) == list(range(len(by_window)))
    for number, places in by_window.items():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *[p[1] for p in places]]).tolist()[:-1]
        assert sum(p[1] for p in places) == window or number == len(by_window) - 1


def test_every_id_is_packed_once(documents):
    rows = [(i, "some words of text, " * (i % 23), f"s{i % 3 if i % 5 else 0}") for i in range(150)]
    rows += [(1000, None, "s1"), (1001, "", None), (1002, "word " * 5000, "rare"), (1003, "x", "tiny"), (1004, "naïve Ωmega", None)]
    for window in (64, 2048):
        check(rows, pack(documents(rows), PATH, window=window).collect(), window)


def test_many_small_sources_alternate(documents):
    """200 sources of equal size, and as many with one document each."""
    rows = [(i, "some words of text " * 5, f"s{i // 20}") for i in range(4000)]
    rows += [(4000 + i, "some words of text " * 5, f"one{i}") for i in range(200)]
    found = pack(documents(rows), PATH, window=2048).collect()
    check(rows, found, 2048)
    windows = {}
    for r in found:
        windows.setdefault(r.sequence_id, []).append(rows[r.id][2])
    windows.pop(max(windows))
    assert all(len(set(sources)) > 0.8 * len(sources) for sources in windows.values())
    half = [source for number, sources in windows.items() if number < len(windows) / 2 for source in sources]
    assert 60 < sum(source.startswith("one") for source in half) < 140


def test_one_small_source_and_empty_table(documents):
    check([(1, "a", "s")], pack(documents([(1, "a", "s")]), PATH).collect(), 2048)
    assert pack(documents([]), PATH).count() == 0
