from __future__ import annotations

import hashlib
import re

import pytest

from balancete.llm.exact_dedup import drop_exact_copies, find_exact_copies

ROWS = [
    (5, "same  text"), (3, "same\ttext"), (9, " same text"), (8, "same text\n"), (4, "same text "),
    (1, None), (2, ""), (6, " "), (7, "\x0b\n"), (10, "same\xa0text"), (11, "Same text"),
    *[(i, "hot copy " * 50) for i in range(100, 400)],
    *[(i, "hot copy " * 50 + str(i % 40)) for i in range(400, 500)],
]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_matches_grouping_by_text(spark, documents, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the copies are cut
    try:
        found = find_exact_copies(documents(ROWS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(ROWS) and {tuple(r) for r in found} == expected(ROWS)


def test_repeated_rows_and_null_identifiers(documents):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (2, "d")]
    found = find_exact_copies(documents(rows)).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in found if r.kept) == [(0, 2), (1, 3), (2, 1), (2, 1)]
    kept = drop_exact_copies(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "b"), (1, "a"), (2, "c"), (2, "d")]


def test_empty_table(documents):
    assert find_exact_copies(documents([])).count() == 0 and drop_exact_copies(documents([])).count() == 0
