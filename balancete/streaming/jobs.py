"""Named streaming jobs over a folder of input tables.

Each job streams a table of the folder through its incremental processor
until the source is drained (``availableNow``), then returns the published
result. Stream checkpoints and outputs live under a fresh run folder in the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.plans.workspace import new_run_folder
from balancete.sources.tables import TableFolder
from balancete.streaming.archive_stream import ArchiveStreamJob, archive_stream
from balancete.streaming.ledger_stream import LedgerStreamJob, ledger_line_stream


def _drained_ledger_job(spark: SparkSession, folder: str) -> LedgerStreamJob:
    tables = TableFolder(spark, folder)
    job = LedgerStreamJob(spark, tables.operator_registry(), new_run_folder(spark, "ledger-stream"))
    job.start(ledger_line_stream(spark, tables.folder, "ledger_lines.parquet")).awaitTermination()
    return job


def incremental_ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines consolidated, validated and enriched as they land."""
    return _drained_ledger_job(spark, folder).enriched()


def streaming_operator_quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running valid totals per tax ID and period while ledger lines stream in."""
    return _drained_ledger_job(spark, folder).operator_period_totals()


def streaming_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running entries and amounts per period and reason while ledger lines stream in."""
    return _drained_ledger_job(spark, folder).rejection_counts()


def incremental_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched archives extracted once each as they arrive."""
    tables = TableFolder(spark, folder)
    job = ArchiveStreamJob(spark, new_run_folder(spark, "archive-stream"))
    for query in job.start(archive_stream(spark, tables.folder, "ledger_archives.parquet")):
        query.awaitTermination()
    return job.ledger().select(
        "archive_id", "arquivo_origem", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_final"
    )
