from __future__ import annotations

import random

import pytest

from balancete.llm import ngram_join
from balancete.llm.components import connected_components
from balancete.llm.ngram_join import fewest_matches, similar_documents


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, threshold=0.8):
    sets = [(i, shingle_set(text)) for i, text in rows]
    links = {i: set() for i, _ in rows}
    for n, (a, left) in enumerate(sets):
        for b, right in sets[:n]:
            if left and right and len(left & right) >= threshold * len(left | right):
                links[a].add(b)
                links[b].add(a)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(links[i]))
    return out


def made_up_documents(seed, groups=25, members=12):
    """Groups of texts that differ from a common one by up to nine changed words."""
    draw = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([3, 5, 30, 120, 400]))]
        for _ in range(draw.randrange(1, members)):
            words = list(base)
            for _ in range(draw.randrange(10) if len(base) > 30 else draw.randrange(2)):
                words[draw.randrange(len(words))] = f"x{draw.randrange(3000)}"
            rows.append((len(rows), "  ".join(words)))
    return rows


@pytest.mark.parametrize("block", [1024, 4])
def test_links_and_classes_match_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = made_up_documents(block)
    rows += [(9000, None), (9001, " \n"), (9002, "one two"), (9003, "one  two"), (9004, "two one")]
    found = {r.id: (r.class_id, r.n_links) for r in similar_documents(documents(rows)).collect()}
    assert found == expected(rows)
    assert sum(links for _, links in found.values()) > 100


def test_repeated_rows(documents):
    text = " ".join(map(str, range(50)))
    rows = [(1, text), (1, text), (None, text + " 50"), (1, "something else"), (2, "something else")]
    found = sorted((r.id or 0, r.class_id or 0, r.n_links) for r in similar_documents(documents(rows)).collect())
    assert found == [(0, 1, 2), (1, 1, 1), (1, 1, 2), (1, 1, 2), (2, 1, 1)]


def test_empty_table(documents):
    assert similar_documents(documents([])).count() == 0


def test_pruning_keeps_what_can_still_reach_the_threshold():
    fewest = fewest_matches(0.8, 1e-4)
    assert list(fewest) == [16, 32, 48, 64, 80] and all(0.3 * n < m < 0.75 * n for n, m in fewest.items())


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
