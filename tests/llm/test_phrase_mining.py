from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from balancete.llm import phrase_mining
from balancete.llm.phrase_mining import Words, collocations, split_words, word_hashes


def plain_collocations(rows, least, longest, best):
    """Counts every phrase of every piece in dictionaries and tries every cut."""
    found, words = Counter(), Counter()
    for _, text, _, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            for size in range(1, longest + 1):
                found.update((lang or "und", *piece[i : i + size]) for i in range(len(piece) - size + 1))
    frequent = {phrase: a for phrase, a in found.items() if a >= least and len(phrase) > 2}
    kept = []
    for (lang, *phrase), a in frequent.items():
        holders = [b for (other, *longer), b in frequent.items() if other == lang and len(longer) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(longer)} "]
        if any(100 * b >= 50 * a for b in holders):
            continue
        cuts = [(found[lang, *phrase[:k]], found[lang, *phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        kept.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    ranks, out = Counter(), []
    for lang, score, a, phrase, l, r in sorted(kept):
        ranks[lang] += 1
        if ranks[lang] <= best:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return out


def made_up_rows():
    chance = random.Random(8)
    words = [f"w{i}" for i in range(30)] + ["É", "Zoë", "new", "YORK", "city", "'"]
    rows = []
    for i in range(150):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", " ", "\t", " \t ", ". ", ",", "\n", "\x0b"]) for _ in range(60))
        rows.append((i, text + " New York City" * chance.randrange(4), "s", chance.choice(["en", "fr", None])))
    odd = [None, "", " ", ".", "new york city", "x" * 100_000, "of the " * 5000, "a b" * 9, " new york city"]
    return rows + [(1000 + i, text, "s", "en") for i, text in enumerate(odd)] + rows[:3]


def test_words_and_pieces():
    words, pieces, texts = split_words(["A b. C", "", "É\td\n\ne", "f"])
    assert words.to_pylist() == ["a", "b", "c", "É", "d", "e", "f"]
    assert texts.tolist() == [0, 0, 0, 2, 2, 2, 3]
    assert len(set(pieces.tolist())) == 5 and pieces[0] == pieces[1] and pieces[3] == pieces[4]


@pytest.mark.parametrize(("least", "longest", "best", "bits"), [(10, 3, 2000, 27), (4, 4, 25, 8), (3, 2, 7, 27)])
def test_same_as_counting_every_phrase(documents, monkeypatch, least, longest, best, bits):
    monkeypatch.setattr(phrase_mining, "TABLE_BITS", bits)  # a full table prunes nothing
    monkeypatch.setattr(phrase_mining, "TEXT_BYTES", 20_000)
    monkeypatch.setattr(phrase_mining, "WORDS", 500)
    rows = made_up_rows()
    found = collocations(documents(rows, 4), least, longest, best=best).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, least, longest, best)
    assert found


def test_rare_phrases_are_not_passed_on():
    texts = pa.array([f"new york rare{i} word{i}" for i in range(100)])
    words = Words(texts, pa.array(["en"] * 100))
    table = np.zeros(2**phrase_mining.TABLE_BITS // 8, np.uint8)
    for _, at, hashes in words.phrase_hashes(3):
        bits = hashes[at % 4 == 0] >> np.uint64(64 - phrase_mining.TABLE_BITS)
        often, n = np.unique(bits, return_counts=True)
        np.bitwise_or.at(table, often[n >= 10] >> 3, (1 << (often[n >= 10] & 7)).astype(np.uint8))
    found = [(row["phrase"], row["n"]) for row in words.counts(3, table).to_pylist() if row["length"] > 1]
    assert found == [("new york", 100)]


def test_hashes_of_words():
    words = ["", "a", "a\0", "É", "12345678", "123456789", "x" * 255, "x" * 256, "x" * 257, "x" * 100_000]
    hashes = word_hashes(pa.array(["before", *words, *words]).slice(1)).tolist()
    assert hashes[: len(words)] == hashes[len(words) :]
    assert len(set(hashes)) == len(words)
    assert len(word_hashes(pa.array([], pa.string()))) == 0


def test_products_beyond_64_bits_are_exact(spark):
    row = "cast(3000000000001 as decimal(15,0)) a, cast(3000000000007 as decimal(15,0)) l"
    score = spark.sql(f"select div(a * a * 1000000, l * l) s from (select {row})").first().s
    assert score == 10**6 * 3000000000001**2 // 3000000000007**2


def test_extra_columns_with_clashing_names_and_an_empty_table(spark, documents):
    table = spark.createDataFrame([("ab cd", "x", 1, 2)] * 12, "text string, phrase string, n int, a int").selectExpr("*", "'en' as lang")
    assert [tuple(r) for r in collocations(table).collect()] == [("en", 1, "ab cd", 12, 12, 12, 24, 10**6)]
    assert collocations(documents([])).count() == 0
