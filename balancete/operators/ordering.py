"""First row per key in an explicit order, without windows.

``first_by_order`` is a grouped ``min_by`` over a struct of the order columns.
It aggregates partially before the shuffle, so a key holding a large share of
the rows never lands whole in one task, unlike a window partitioned by the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.plans.workspace import checkpoint_root

# Order of ledger lines: landing time, then file, member and line number, then
# the snapshot time of the registry row the line matched. Rows tied on all of
# these are identical.
LINE_ORDER = ("loaded_at", "archive", "member", "line_no", "snapshot_at")


def order_key(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def first_by_order(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One row per ``keys`` with ``values`` taken from the first row in ``order``.

    Null values are kept as they are on that row.
    """
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), order_key(order))
    return (
        df.groupBy(*keys)
        .agg(picked.alias("_first"))
        .select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])
    )


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based row number in ``order`` without a single-task window.

    The rows are range-partitioned by the order (a distributed sort), numbered
    within each range, and shifted by the row count of all earlier ranges. The
    per-range counts are one row per partition, so their running sum is tiny.
    The sorted rows are checkpointed first, since both halves of the job must
    see the same ranges.
    Rows tied on the whole order get consecutive numbers in arbitrary order.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.orderBy(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range", "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )
