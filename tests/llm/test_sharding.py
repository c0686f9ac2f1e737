from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from balancete.llm.sharding import assign_shards, jump_hash


def jump_one(key: int, shards: int) -> int:
    """The published loop, one key at a time."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_matches_the_published_loop():
    keys = np.array([0, 1, -1, 42, 2**63 - 1, -(2**63), *range(1000, 1200)], np.int64)
    for shards in (1, 2, 7, 40, 1000):
        assert jump_hash(keys, shards).tolist() == [jump_one(int(k) % 2**64, shards) for k in keys]


def test_slots_have_no_gaps_and_growth_moves_rows_only_into_the_new_shard(spark):
    ids = [*range(500), 7, 7, 7, None, None]
    table = spark.createDataFrame([(i, "x", "taken") for i in ids], "doc_id long, text string, slot string").repartition(5)
    rows = assign_shards(table, ["doc_id"], 6).collect()
    assert len(rows) == len(ids)
    for shard in range(6):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert all(r.grown_shard in (r.shard, 6) for r in rows)
    assert 0 < sum(r.grown_shard == 6 for r in rows) < len(ids) / 3
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1


def test_empty_table(documents):
    assert assign_shards(documents([]), ["doc_id"], 4).count() == 0


def test_same_shards_however_the_table_is_cut(documents):
    rows = [(i, str(i)) for i in range(200)]
    one, many = (assign_shards(documents(rows, n), ["doc_id"], 9).select("doc_id", "shard", "slot") for n in (1, 6))
    assert one.exceptAll(many).isEmpty() and one.filter(F.col("shard").isNull()).isEmpty()
