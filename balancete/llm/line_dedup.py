"""Removal of lines that many documents share.

Every long enough line is reduced to a hash. The hashes are dealt out by range
and sorted by document and position, so one pass over each partition sees
where a line occurs first (in the largest document identifier) and where else.
The result is a compressed bitmap for each document that says which of its
lines stay; texts do not travel with the hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.tables import BLANKS, read_table, whole_runs
from balancete.plans.workspace import checkpoint_root
from balancete.worker_code import ship_by_value

ship_by_value(__name__)


def _document_key(id_column: str, text_column: str) -> Column:
    """Tells rows apart that repeat an identifier with another text."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))


def _line_hashes(min_length: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, positions, digests = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for position, line in enumerate(text.split("\n") if text else ()):
                    key = line.strip(BLANKS)
                    if len(key) >= min_length:
                        rows.append(row)
                        positions.append(position)
                        # bytes.lower() changes A to Z only
                        digests.append(blake2b(key.encode().lower(), digest_size=16).digest())
            yield pa.RecordBatch.from_pydict(
                {
                    "line": pa.array(digests, pa.binary()),
                    "document": batch.column("document").take(pa.array(rows, pa.int64())),
                    "position": pa.array(positions, pa.int32()),
                }
            )

    return hashes


def _shared_lines(min_documents: int):
    """Lines to drop; of the runs that a partition boundary may cut, all lines."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), True
        for table, last in whole_runs(batches, ["line"]):
            table = table.combine_chunks()
            lines = table.column("line")
            ids = pc.struct_field(table.column("document"), "id")
            new_line = _changes(lines)
            new_document = new_line | _changes(ids)
            line = np.cumsum(new_line) - 1
            documents = np.add.reduceat(new_document.astype(np.int64), np.flatnonzero(new_line))[line]
            rank = np.cumsum(new_document)
            rank = rank - rank[np.flatnonzero(new_line)][line]  # 0: the document that keeps the line
            cut = (line == 0) & first | (line == line[-1]) & last
            first = False
            rows = np.flatnonzero(cut | (documents >= min_documents) & (rank > 0))
            found = table.take(pa.array(rows))
            heads = new_line[rows]
            yield from pa.table(
                {
                    "line": found.column("line"),
                    "document": found.column("document"),
                    "position": found.column("position"),
                    "cut": cut[rows],
                    "documents": np.where(heads, documents[rows], 0),
                    "leads": rank[rows] == 0,
                    "part": np.full(len(rows), part, np.int32),
                }
            ).to_batches(max_chunksize=100_000)

    return shared


def _changes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Whether a value differs from the one before; nulls equal each other."""
    changed = np.ones(len(column), bool)
    here, before = column.slice(1), column.slice(0, len(column) - 1)
    unlike = pc.or_(pc.fill_null(pc.not_equal(here, before), False), pc.not_equal(pc.is_null(here), pc.is_null(before)))
    changed[1:] = unlike.to_numpy() if isinstance(unlike, pa.ChunkedArray) else unlike.to_numpy(zero_copy_only=False)
    return changed


def line_keep_bitmaps(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """``document``, ``n_dropped`` and ``keep`` of every document that loses lines.

    Lines are compared without ASCII white space at their ends and with A to Z
    in lower case. A line of at least ``min_length`` characters found in at
    least ``min_documents`` identifiers stays only in the largest of them (as
    often as it stands there). ``keep`` holds one bit for each line, packed and
    compressed; lines after its end stay. Null identifiers count as one
    document, smaller than all others.
    """
    checkpoint_root(docs.sparkSession)
    key = _document_key(id_column, text_column)
    texts = docs.select(key.alias("document"), F.col(text_column).alias("text"))
    document = f"document struct<id: {dict(docs.dtypes)[id_column]}, text_hash: bigint>"
    hashes = texts.mapInArrow(_line_hashes(min_length), f"line binary, {document}, position int")
    spread = [F.col("line"), F.col("document.id").desc_nulls_last()]
    shared = (
        hashes.repartitionByRange(*spread)
        .sortWithinPartitions(*spread, "document.text_hash", "position")
        .mapInArrow(
            _shared_lines(min_documents),
            f"line binary, {document}, position int, cut boolean, documents long, leads boolean, part int",
        )
        .checkpoint()
    )
    # A line cut by a boundary: at most two for each partition. All rows of an
    # identifier are in one partition, so the counts add up.
    whole = (
        shared.filter("cut").groupBy("line")
        .agg(F.sum("documents").alias("all_documents"), F.min("part").alias("first_part"))
        .withColumn("cut", F.lit(True))
    )
    dropped = shared.join(F.broadcast(whole), ["line", "cut"], "left").filter(
        ~F.col("cut")
        | (F.col("all_documents") >= min_documents) & ~(F.col("leads") & (F.col("part") == F.col("first_part")))
    )

    @F.pandas_udf("binary")
    def bitmap(dropped_lines: pd.Series) -> pd.Series:
        def pack(positions: np.ndarray) -> bytes:
            keep = np.ones((positions.max() // 8 + 1) * 8, bool)
            keep[positions] = False
            return zlib.compress(np.packbits(keep).tobytes())

        return dropped_lines.map(pack)

    # A repeated row finds each of its lines once for every copy.
    return (
        dropped.groupBy("document").agg(F.collect_set("position").alias("positions"))
        .select("document", F.size("positions").cast("long").alias("n_dropped"), bitmap("positions").alias("keep"))
    )


def drop_shared_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """``docs`` without the shared lines, and ``n_dropped`` for each row.

    Documents that lose nothing keep their text as it is, null included.
    """
    bitmaps = line_keep_bitmaps(docs, id_column, text_column, min_documents, min_length)

    @F.pandas_udf("string")
    def kept_lines(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        def apply(text: str | None, keep: bytes | None) -> str | None:
            if text is None or keep is None:
                return text
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].tolist()
            return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :])

        return pd.Series([apply(*pair) for pair in zip(texts, keeps)], dtype=object)

    rows = docs.select(F.struct(*docs.columns).alias("row"), _document_key(id_column, text_column).alias("document"))
    others = [F.col(f"row.{name}") for name in docs.columns if name not in (text_column, "n_dropped")]
    return rows.join(bitmaps, "document", "left").select(
        *others,
        kept_lines(f"row.{text_column}", "keep").alias(text_column),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and the checksum of the remaining text of every document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    docs = docs.withColumn("n_lines", (F.length(F.regexp_replace("text", "[^\n]+", "")) + 1).cast("long"))
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
