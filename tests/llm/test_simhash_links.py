from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from balancete.llm import simhash_links
from balancete.llm.simhash_links import fingerprint, segment_counts, simhash_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64(gram.encode(), seed=42).intdigest() for gram in grams]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict, limit: int) -> dict:
    """Compares all pairs and spreads the smallest identifier along the links."""
    found = {i: i for i in prints}
    while True:
        new = {i: min(found[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= limit) for i in prints}
        if new == found:
            return found
        found = new


def made_up_texts() -> list[tuple[int, str | None]]:
    chance = random.Random(2)
    words = [f"Wort{i}é" for i in range(400)]
    rows = []
    for _ in range(12):
        base = chance.choices(words, k=chance.choice([3, 60, 400]))
        for copy in range(8):
            text = list(base)
            for _ in range(copy // 2):
                text[chance.randrange(len(text))] = chance.choice(words)
            rows.append(" \t".join(text) + "\n" * copy)
    rows += [None, "", " \n ", "one", "ONE", "a b c", "a  b\tc", "x" * 300_000, "ab " * 50_000]
    return list(enumerate(rows, 100))


def test_a_known_fingerprint_and_texts_of_few_words():
    assert fingerprint("ab") == xxhash.xxh64(b"ab", seed=42).intdigest()
    assert fingerprint("a b c") == xxhash.xxh64(b"a b c", seed=42).intdigest()
    assert fingerprint("") == fingerprint(None) == 0


@pytest.mark.parametrize("block", [4096, 3])
def test_same_components_as_comparing_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(simhash_links, "BLOCK", block)
    rows = made_up_texts()
    docs = documents(rows, 5)
    found = simhash_components(docs).collect()
    prints = {i: plain_fingerprint(text) for i, text in rows}
    assert {r.id: r["print"] % 2**64 for r in found} == prints
    expected = plain_components(prints, 4)
    assert {r.id: r.component_id for r in found} == expected
    assert len(rows) == len(found) and len(set(expected.values())) < len(set(prints.values())) - 5


def test_links_of_close_fingerprints_between_all_cells(spark, monkeypatch):
    """Random fingerprints with neighbours 1 to 6 bits away, given as they are."""
    chance = random.Random(7)
    prints = [chance.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for near in list(prints):
        for bits in range(1, 7):
            for bit in chance.sample(range(64), bits):
                near ^= 1 << bit
            prints.append(near)
    monkeypatch.setattr(simhash_links, "fingerprint", lambda text: int(text or 0))
    rows = spark.createDataFrame([(i, str(p)) for i, p in enumerate(prints)], "doc_id long, text string")
    expected = plain_components(dict(enumerate(prints)), 4)
    assert {r.id: r.component_id for r in simhash_components(rows).collect()} == expected


def test_points_are_never_further_apart_than_fingerprints():
    chance = np.random.default_rng(1)
    a, b = chance.integers(0, 2**64, (2, 500), np.uint64)
    b[:250] = a[:250] ^ (np.uint64(1) << chance.integers(0, 64, 250, np.uint64))
    assert (np.abs(segment_counts(a) - segment_counts(b)).sum(axis=1) <= np.bitwise_count(a ^ b)).all()


def test_repeated_rows_null_identifiers_clashing_columns_and_an_empty_table(spark, documents):
    rows = [(5, "a b c d e", 1, 2), (5, "a b c d e", 3, 4), (None, "a b c d e", 5, 6), (7, None, 7, 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, print int, component_id int")
    assert sorted((r.id or 0, r.component_id) for r in simhash_components(table).collect()) == [(0, 5), (5, 5), (5, 5), (7, 7)]
    assert simhash_components(documents([])).count() == 0
