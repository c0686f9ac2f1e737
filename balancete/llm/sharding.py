"""Assignment of rows to shards by jump consistent hashing.

The shard of a row depends on its key and the number of shards alone: there is
no ring table to keep, and appending one shard moves only the rows that the
new shard takes (about one in ``shards + 1``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.llm.tables import read_table, shuffle_partitions
from balancete.worker_code import ship_by_value

ship_by_value(__name__)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard in ``0..shards-1`` of every 64-bit key.

    Each key seeds a linear congruential generator whose draws say at which
    shard count the key would next move; the last move below ``shards`` wins.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while moving.size:
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(keys: list[str], shards: int) -> Column:
    """The shard of a row, from a hash of its key columns (nulls are a key like any other)."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards))

    return jump(F.xxhash64(*keys))


def number_slots(sharded: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Adds each row's position in its shard: 0, 1, 2 ... without gaps.

    A shard may hold more rows than one task should sort, so its rows are split
    into chunks by a hash of ``order``. Chunks are numbered on their own and
    start after the rows of the chunks before them; the table of chunk sizes
    has ``shards * chunks`` rows at most, whatever the input, and is broadcast.
    Rows equal in every ``order`` column take neighbouring slots in any order.
    """
    chunks = shuffle_partitions(sharded.sparkSession)
    place = F.struct(F.col(shard).alias("shard"), F.pmod(F.xxhash64(*order), F.lit(chunks)).alias("chunk"))
    before = Window.partitionBy("place.shard").orderBy("place.chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sharded.groupBy(place.alias("place")).agg(F.count("*").alias("rows"))
        .select("place", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    rows = sharded.select(F.struct(*sharded.columns).alias("row"), place.alias("place"))
    within = Window.partitionBy("place").orderBy(*[f"row.{name}" for name in order])
    return (
        rows.withColumn("number", F.row_number().over(within))
        .join(F.broadcast(starts), "place")
        .select("row.*", (F.col("start") + F.col("number") - 1).alias(slot))
    )


def assign_shards(docs: DataFrame, keys: list[str], shards: int, order: list[str] | None = None) -> DataFrame:
    """``docs`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    Null keys share one shard, repeated rows get slots of their own, and an
    empty table stays empty. Columns of ``docs`` that have one of the three
    names are replaced.
    """
    kept = docs.drop("shard", "grown_shard", "slot")
    sharded = kept.withColumns({"shard": shard_of(keys, shards), "grown_shard": shard_of(keys, shards + 1)})
    return number_slots(sharded, "shard", order or keys)


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    ``size`` is the text's UTF-8 bytes plus 16 for the row itself. A null text
    has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(measured, ["doc_id"], shards, order=["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
