"""Streams over ledger lines and archives landing in several files, with a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from balancete.plans.expense_flow import ExpenseFlow
from balancete.sources.archives import archive_expense_ledger
from balancete.sources.tables import TableFolder
from balancete.streaming.archive_stream import ArchiveStreamJob, archive_stream
from balancete.streaming.ledger_stream import LedgerStreamJob, ledger_line_stream
from balancete.operators import reports
from tests.conftest import table_folders
from tests.oracle import _key


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _land_in_order(spark, ledger, folder, parts):
    """Writes the lines into ``parts`` files by landing-time range, oldest first."""
    bounds = ledger.select(F.percentile_approx("loaded_at", [i / parts for i in range(1, parts)]).alias("b")).first()["b"]
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        part = ledger
        if lo is not None:
            part = part.filter(F.col("loaded_at") > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("loaded_at") <= F.lit(hi))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp_{i}")
        produced = [f for f in os.listdir(f"{folder}/tmp_{i}") if f.endswith(".parquet")]
        os.rename(f"{folder}/tmp_{i}/{produced[0]}", f"{folder}/lines_{i:03d}.parquet")


@pytest.fixture(scope="module")
def source(data_dir):
    return table_folders(data_dir, ("sf0.001",))[0]


def test_ledger_stream_restart_matches_batch(spark, source):
    tables = TableFolder(spark, source)
    landing = tempfile.mkdtemp(prefix="landing-")
    _land_in_order(spark, tables.ledger_lines(), landing, 4)
    out = tempfile.mkdtemp(prefix="ledger-stream-")
    registry = tables.operator_registry()

    first = LedgerStreamJob(spark, registry, out, snapshot_every=2)
    stream = ledger_line_stream(spark, landing, "lines_*.parquet", files_per_trigger=1)
    query = first.start(stream, available_now=False)
    # stop after the first micro-batches, then resume from the checkpoint
    import time

    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        time.sleep(0.5)
    query.stop()

    resumed = LedgerStreamJob(spark, registry, out, snapshot_every=2)
    resumed.start(ledger_line_stream(spark, landing, "lines_*.parquet", files_per_trigger=1)).awaitTermination()

    flow = ExpenseFlow(tables.ledger_lines(), registry)
    assert _multiset(resumed.enriched()) == _multiset(flow.enriched)
    assert _multiset(resumed.quarantine()) == _multiset(flow.rejected)
    assert _multiset(resumed.rejection_counts()) == _multiset(reports.rejection_reason_counts(flow.validated))
    totals = flow.enriched.groupBy("CNPJ", "Ano", "Trimestre").agg(
        F.sum("ValorDespesas").cast("decimal(25,2)").alias("total"), F.count(F.lit(1)).alias("entries")
    )
    assert _multiset(resumed.operator_period_totals()) == _multiset(totals)
    batches = spark.read.parquet(resumed.enriched_path).select("batch_id").distinct().count()
    assert batches >= 2
    assert spark.read.parquet(resumed.totals_snapshot_path).select("batch_id").distinct().count() >= 1


def test_archive_stream_extracts_each_archive_once(spark, source):
    tables = TableFolder(spark, source)
    archives = tables.ledger_archives()
    landing = tempfile.mkdtemp(prefix="archives-")
    # the same archives land twice, in two files; each must be extracted once
    archives.coalesce(1).write.mode("overwrite").parquet(f"{landing}/a")
    archives.coalesce(1).write.mode("overwrite").parquet(f"{landing}/b")
    for sub in ("a", "b"):
        produced = [f for f in os.listdir(f"{landing}/{sub}") if f.endswith(".parquet")]
        os.rename(f"{landing}/{sub}/{produced[0]}", f"{landing}/archives_{sub}.parquet")
    out = tempfile.mkdtemp(prefix="archive-stream-")
    job = ArchiveStreamJob(spark, out)
    for q in job.start(archive_stream(spark, landing, "archives_*.parquet", files_per_trigger=1)):
        q.awaitTermination()
    rerun = ArchiveStreamJob(spark, out)
    for q in rerun.start(archive_stream(spark, landing, "archives_*.parquet", files_per_trigger=1)):
        q.awaitTermination()
    assert _multiset(rerun.ledger()) == _multiset(archive_expense_ledger(archives))


def test_archives_start_no_more_tasks_than_there_are(spark, source, tmp_path):
    archives = TableFolder(spark, source).ledger_archives()
    job, number = ArchiveStreamJob(spark, str(tmp_path)), archives.count()
    assert number < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert job.new_archives(archives.union(archives), 0).rdd.getNumPartitions() <= number
    assert job.new_archives(archives, 0).count() == number  # a batch that is replayed
    assert job.new_archives(archives, 1).count() == 0


def test_archive_report_lists_corrupt_archives_once(spark, source, tmp_path):
    archives = TableFolder(spark, source).ledger_archives()
    # an archive made up for this test, which is no ZIP file
    corrupt = archives.limit(1).withColumns({"archive_id": F.lit(-1).cast("long"), "content": F.lit(b"no archive")})
    job = ArchiveStreamJob(spark, str(tmp_path))
    for batch_id in (0, 1):
        job.process_batch(archives.union(corrupt), batch_id)
    assert [row.status for row in job.report().filter("archive_id = -1").collect()] == ["corrupt"]
    assert _multiset(job.ledger()) == _multiset(archive_expense_ledger(archives))


def test_ledger_batches_are_not_held_in_memory(spark, source, tmp_path, monkeypatch):
    tables = TableFolder(spark, source)
    job = LedgerStreamJob(spark, tables.operator_registry(), str(tmp_path))
    monkeypatch.setattr(type(tables.ledger_lines()), "persist", lambda *_: pytest.fail("a batch is held"))
    job.process_batch(tables.ledger_lines(), 0)
    assert _multiset(job.enriched()) == _multiset(ExpenseFlow(tables.ledger_lines(), tables.operator_registry()).enriched)
