from __future__ import annotations

import zlib

import numpy as np
import pytest

from balancete.llm.line_dedup import drop_shared_lines, line_keep_bitmaps

LONG, OTHER, WIDE = "A line that many documents hold", "Another line of some length", "é" * 20
ROWS = [
    (1, f"{LONG}\nown words of the first one\n  {LONG.upper()}\t"),
    (2, f"short\n{LONG.lower()}\nshort\n{OTHER}"),
    (3, f"\n{LONG}\n\n{LONG}\n"),
    (4, f"{OTHER}\nshort"),
    (5, f"{WIDE}\nshort"), (6, WIDE), (7, WIDE), (8, WIDE.upper()), (9, None), (10, ""), (11, "é" * 19),
    *[(i, f"common passage number one\nline {i} has its own long text\ncommon passage number one") for i in range(50, 350)],
]


def expected(rows, min_documents=3):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    shared = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= min_documents}
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if shared.get(key(line), i) == i]
        out[i] = (None if text is None else "\n".join(kept), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("partitions", [2, 40])
def test_matches_brute_force(spark, documents, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = drop_shared_lines(documents(ROWS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.doc_id: (r.text, r.n_dropped) for r in found} == expected(ROWS) and len(found) == len(ROWS)


def test_bitmaps_hold_the_kept_lines(documents):
    rows = {r.document.id: r for r in line_keep_bitmaps(documents(ROWS)).collect()}
    bits = np.unpackbits(np.frombuffer(zlib.decompress(rows[1].keep), np.uint8))
    assert bits[:3].tolist() == [0, 1, 0] and rows[1].n_dropped == 2
    assert 3 not in rows and 349 not in rows


def test_repeated_identifiers_count_as_one_document(documents):
    rows = [(1, LONG), (1, LONG), (1, f"x\n{LONG}"), (None, LONG)]
    assert all(r.n_dropped == 0 for r in drop_shared_lines(documents(rows)).collect())
    found = drop_shared_lines(documents([*rows, (2, LONG)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, ""), (1, ""), (1, ""), (1, "x"), (2, LONG)]


def test_empty_table(documents):
    assert drop_shared_lines(documents([])).count() == 0
