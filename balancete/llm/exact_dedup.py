"""Exact deduplication by sorting documents on their content.

Rows are dealt out by sampled splitters over the normalised text, sorted
inside each partition, and every text is compared in full with its neighbour.
A run of equal texts keeps its smallest identifier. The identifier is part of
the splitters, so a text with very many copies spreads over several partitions
instead of meeting in one task; the runs cut that way are the first and last of
a partition, at most two for each, and are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.tables import BLANK_RUN, read_table, whole_runs
from balancete.plans.workspace import checkpoint_root
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

# Leading characters of a text that the splitters hold, so that sampling them
# stays cheap with very long texts; the digest orders texts with equal starts.
SPLITTER_CHARACTERS = 32


def _normalised(text_column: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), BLANK_RUN, " ")


def _sorted_by_content(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    rows = docs.select(F.col(id_column).alias("id"), _normalised(text_column).alias("text"))
    rows = rows.withColumns({"start": F.substring("text", 1, SPLITTER_CHARACTERS), "digest": F.unhex(F.sha2("text", 256))})
    order = [F.col("start"), F.col("digest"), F.col("id").asc_nulls_last()]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("start")


def _numbered_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares neighbouring texts in full and replaces them by the number of their run."""
    last, run = None, -1
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        new = np.ones(batch.num_rows, bool)
        new[0] = last is None or text[0].as_py() != last
        new[1:] = pc.not_equal(text.slice(1), text.slice(0, batch.num_rows - 1)).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(new)
        last, run = text[-1].as_py(), int(runs[-1])
        columns = {n: batch.column(n) for n in batch.schema.names if n != "text"}
        yield pa.RecordBatch.from_pydict(columns | {"run": pa.array(runs, pa.int64())})


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for table, last in whole_runs(_numbered_runs(batches), ["run"]):
        runs = table.column("run").to_numpy()
        starts = np.flatnonzero(np.diff(runs, prepend=runs[0] - 1))
        sizes = np.diff(starts, append=len(runs))
        first = np.zeros(len(runs), bool)
        first[starts] = True
        ids = table.column("id").combine_chunks()
        yield from pa.table(
            {
                "id": ids,
                "digest": table.column("digest"),
                "keep_id": ids.take(pa.array(np.repeat(starts, sizes))),
                "group_size": np.repeat(sizes, sizes).astype(np.int64),
                "first": first,
                "part": np.full(len(runs), part, np.int32),
                "cut": (runs == 0) | (last & (runs == runs[-1])),
            }
        ).to_batches(max_chunksize=100_000)


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; a null text counts as empty. Of equal texts the row with
    the smallest identifier is kept (a null one only if there is no other), and
    of repeated rows just one.
    """
    checkpoint_root(docs.sparkSession)
    kind = dict(docs.dtypes)[id_column]
    marked = (
        _sorted_by_content(docs, id_column, text_column)
        .mapInArrow(_copies, f"id {kind}, digest binary, keep_id {kind}, group_size long, first boolean, part int, cut boolean")
        .checkpoint()
    )
    joined = (  # at most two rows for each partition
        marked.filter("cut and first").groupBy("digest")
        .agg(F.min_by("keep_id", "part").alias("whole_id"), F.sum("group_size").alias("whole_size"), F.min("part").alias("first_part"))
        .withColumn("cut", F.lit(True))
    )
    return marked.join(F.broadcast(joined), ["digest", "cut"], "left").select(
        "id",
        F.when(F.col("cut"), F.col("whole_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("first") & (~F.col("cut") | (F.col("part") == F.col("first_part")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`find_exact_copies` keeps, with all their columns."""
    kept = find_exact_copies(docs, id_column, text_column).filter("kept")
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.struct(F.col(id_column).alias("id"), F.sha2(_normalised(text_column), 256).alias("text_sha256")).alias("key"),
    )
    # Rows repeated with identifier and text share a key, hence the last step.
    return (
        rows.join(kept.select(F.struct("id", "text_sha256").alias("key")), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return find_exact_copies(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
