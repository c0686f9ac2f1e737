"""Near copies by SimHash: fingerprints that differ in few bits, as connected components.

1. Each text becomes a 64-bit fingerprint of its four-word shingles.
2. A fingerprint is cut into segments of two bits. The bits set in each segment,
   taken as a point, differ by no more (in Manhattan distance) than the
   fingerprints do. The segments are dealt to groups, so that in at least one
   group two linked points lie within ``limit // groups`` of each other.
3. The counts of a group name a cell of a grid. A fingerprint stays in its own
   cell and visits those that lie up to that distance above it; it meets every
   fingerprint that it may link to in some cell. There the bits themselves are
   compared.

Equal fingerprints are one node. Tasks return one tie for each node, never all
pairs, and a crowded cell is split into blocks whose pairs are tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.text import ascii_lower
from balancete.llm.components import connected_components, smallest_tied
from balancete.llm.tables import BLANK_RUN, join_unique, read_table, whole_runs
from balancete.plans.workspace import checkpoint_root
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

SHINGLE = 4  # words
SEED = 42
BITS = 64
SEGMENT = 2  # bits
GROUPS = 3
BLOCK = 4096  # fingerprints compared with each other in one task
ROWS = 256  # fingerprints compared with a block at a time
HASHES = 100_000  # shingles whose bits are added up at a time


def fingerprint(text: str | None) -> int:
    """The SimHash of a text whose words are parted by single spaces.

    A bit is set if it is set in more than half of the shingles' hashes, repeats
    included. Fewer than four words are one shingle; a text without words gives 0.
    """
    if not text:
        return 0
    data = text.encode()
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    starts = np.append(0, spaces + 1)
    ends = np.append(spaces, len(data))[min(SHINGLE - 1, len(spaces)) :]
    view, ones = memoryview(data), np.zeros(BITS, np.int64)
    for first in range(0, len(ends), HASHES):
        some = zip(starts[first : first + HASHES].tolist(), ends[first : first + HASHES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(view[start:end], SEED) for start, end in some], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "print": prints.view(np.int64)})


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The number of bits set in each segment: one row for each fingerprint."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.reshape(len(prints), -1, SEGMENT).sum(axis=2, dtype=np.int64)


def _steps(size: int, radius: int) -> list[np.ndarray]:
    """The steps from a cell to those that a fingerprint visits.

    Of two points apart, one is to visit the other. That is the one whose sum
    is smaller; with equal sums both visit each other.
    """
    steps = {(0,) * size}
    for _ in range(radius):
        steps |= {tuple(np.add(step, sign * unit).tolist()) for step in steps for unit in np.eye(size, dtype=int) for sign in (1, -1)}
    return [np.array(step) for step in sorted(steps) if any(step) and sum(step) >= 0]


def _cells(limit: int):
    """Each fingerprint with the cells that it lives in and those that it visits."""
    groups = np.array_split(np.arange(BITS // SEGMENT), GROUPS)
    steps = [_steps(len(group), limit // GROUPS) for group in groups]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy()
            counts = segment_counts(prints.view(np.uint64))
            for number, (group, ways) in enumerate(zip(groups, steps)):
                places = (SEGMENT + 1) ** np.arange(len(group))
                own = counts[:, group]
                home = (own @ places) * GROUPS + number
                yield pa.RecordBatch.from_pydict({"cell": home, "print": prints, "visits": np.zeros(len(home), bool)})
                for step in ways:
                    there = ((own + step >= 0) & (own + step <= SEGMENT)).all(axis=1)
                    cell = home[there] + GROUPS * (step @ places)
                    yield pa.RecordBatch.from_pydict({"cell": cell, "print": prints[there], "visits": np.ones(len(cell), bool)})

    return cells


def _linked(prints: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    """The smallest member that links between ``left`` and ``right`` members tie each one to."""
    members = np.arange(len(prints))
    label = members
    for start in range(0, len(left), ROWS):
        some = left[start : start + ROWS]
        a, b = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[right][None]) <= limit)
        a, b = some[a], right[b]
        apart = label[a] != label[b]
        if apart.any():
            label = smallest_tied(len(prints), np.append(a[apart], members), np.append(b[apart], label))
    return label


def _compare(limit: int):
    """Compares the first side of each task with the second and, if so marked, with itself.

    Members come in order, so each is tied to the smallest fingerprint that links lead to.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, ["task"]):
            task, prints = table.column("task").to_numpy(), table.column("print").to_numpy()
            second, alone = table.column("second").to_numpy(), table.column("alone").to_numpy()
            starts = np.flatnonzero(np.diff(task, prepend=task[0] - 1))
            nodes, roots = [], []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(task)]):
                left = np.flatnonzero(~second[start:end])
                right = np.arange(end - start) if alone[start] else np.flatnonzero(second[start:end])
                if not len(left) or end - start == 1:
                    continue
                own = prints[start:end]
                label = _linked(own.view(np.uint64), left, right, limit)
                tied = np.flatnonzero(own != own[label])
                nodes.append(own[tied])
                roots.append(own[label[tied]])
            if nodes:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(nodes), "b": np.concatenate(roots)})

    return compare


def _tasks(members: DataFrame) -> DataFrame:
    """Deals the fingerprints of each cell to the tasks that compare them.

    A crowded cell is cut into blocks. Task (i, j) compares the residents of
    block i with the visitors of block j and, if j > i, with its residents;
    task (i, i) also compares the residents of block i with each other.
    """
    # There are no more cells than a group has possible counts, so this table is small at any size.
    crowded = members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = members.join(F.broadcast(crowded), "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    as_first = dealt.filter("not visits").select("cell", "print", F.col("own").alias("i"), F.col("other").alias("j"), F.lit(False).alias("second"))
    as_second = dealt.filter("visits or other < own").select("cell", "print", F.col("other").alias("i"), F.col("own").alias("j"), F.lit(True).alias("second"))
    return as_first.union(as_second).select(F.xxhash64("cell", "i", "j").alias("task"), "print", "second", F.expr("i = j").alias("alone"))


def simhash_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", limit: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``print`` (the fingerprint) and ``component_id``.

    Fingerprints are linked if they differ in at most ``limit`` of 64 bits;
    ``component_id`` is the smallest identifier that a chain of links leads to.
    Letters A-Z count as lower case and words are parted by ASCII white space. A
    null text and one without words have the fingerprint 0 and are linked like
    any other.
    """
    checkpoint_root(docs.sparkSession)
    plain = F.trim(F.regexp_replace(ascii_lower(F.coalesce(F.col(text_column), F.lit(""))), BLANK_RUN, " "))
    prints = (
        docs.select(F.col(id_column).alias("id"), plain.alias("text"))
        .mapInArrow(_fingerprints, f"id {dict(docs.dtypes)[id_column]}, print long").checkpoint()
    )
    nodes = prints.groupBy("print").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    members = nodes.select("print").mapInArrow(_cells(limit), "cell long, print long, visits boolean")
    ties = _tasks(members).repartition("task").sortWithinPartitions("task", "print").mapInArrow(_compare(limit), "a long, b long")
    tied = connected_components(ties).withColumnRenamed("node", "print").join(nodes, "print")
    smallest = tied.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = nodes.join(tied.select("print", "root"), "print", "left").join(smallest, "root", "left")
    found = found.select("print", "copies", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint()
    return join_unique(prints, found, "print", "copies").select("id", "print", "component_id")


def simhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, in hexadecimal, and its component."""
    return simhash_components(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
