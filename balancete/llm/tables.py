"""Reading document tables and running Arrow functions on executors."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.worker_code import ship_by_value

ship_by_value(__name__)

# ASCII white space: the space and the characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_unique(rows: DataFrame, table: DataFrame, key: str, weight: str, hottest: int = 1000) -> DataFrame:
    """Inner join of ``rows`` to a table that has each key once, though very many rows may share a key.

    ``weight`` says how many rows have a key. The ``hottest`` keys are broadcast,
    so their rows stay where they are; no other key has more than one in
    ``hottest`` of all rows. ``table`` must give the same rows each time it is read.
    """
    hot = F.broadcast(table.orderBy(F.desc(weight), key).limit(hottest))
    rest = rows.join(hot.select(key), key, "left_anti").join(table, key)
    return rows.join(hot, key).union(rest)


class _ByValue:
    """Pickles an object together with its class, so that executors needn't import this package."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcasts an object; tasks find it in ``.value``, the same one in all tasks of a worker."""
    return spark.sparkContext.broadcast(_ByValue(value))


def whole_runs(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, bool]]:
    """Regroups sorted batches so that no run of equal ``key`` columns is cut.

    Yields ``(table, last)``; only the rows of the open run are held back, so
    memory is bounded by the longest run of the partition.
    """
    held: list[pa.RecordBatch] = []

    def at(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(name)[row].as_py() for name in key)

    for batch in batches:
        if not batch.num_rows:
            continue
        end = at(batch, batch.num_rows - 1)
        if at(batch, 0) == end:
            cut = 0
        else:
            low, cut = 0, batch.num_rows - 1  # first row of the last run
            while low < cut:
                middle = (low + cut) // 2
                low, cut = (low, middle) if at(batch, middle) == end else (middle + 1, cut)
        if held and (cut or at(held[-1], 0) != end):
            yield pa.Table.from_batches([*held, *([batch.slice(0, cut)] if cut else [])]), False
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)]), False
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held), True
