"""Incremental extraction of fetched archives with Structured Streaming.

Archive rows are read as a stream and processed with ``foreachBatch``. Each
micro-batch notes the ids it was given and extracts the archives that no
earlier batch had, so an archive listed again is extracted once, also across
restarts. An archive is opened once: the ledger table and the member report,
where corrupt archives are listed, both come from its written parts. A
micro-batch writes folders of its own, so one replayed after a stop replaces
its rows instead of adding them again.

The archives of a micro-batch are dealt to as many tasks as there are archives,
up to the session's number of shuffle partitions: every task starts a Python
worker, which for a few archives would take longer than to extract them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.plans.workspace import new_run_folder, remove_run_folder
from balancete.schemas import LEDGER_ARCHIVES
from balancete.sources.archives import archive_parts, expense_ledger_of, inventory_of, parsed_lines


def archive_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Fetched archives landing as Parquet files in ``folder`` (optionally only names matching
    ``file_pattern``), read as a stream in arrival order."""
    reader = spark.readStream.schema(LEDGER_ARCHIVES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class ArchiveStreamJob:
    """Ledger table and member report of an incremental archive extraction."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.ids_path = f"{self.folder}/archive_ids"
        self.ledger_path = f"{self.folder}/archive_ledger"
        self.report_path = f"{self.folder}/archive_report"

    def new_archives(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The archives of a batch that no earlier one had, each once."""
        ids_path = f"{self.ids_path}/batch_id={batch_id}"
        batch.select("archive_id").distinct().write.mode("overwrite").parquet(ids_path)
        most = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        tasks = max(1, min(most, self.spark.read.parquet(ids_path).count()))
        known = self.spark.read.parquet(self.ids_path).filter(F.col("batch_id") < batch_id)
        new = batch.join(known.select("archive_id"), "archive_id", "left_anti")
        return new.repartition(tasks, "archive_id").dropDuplicates(["archive_id"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        work = new_run_folder(self.spark, "archive-parts")
        archive_parts(self.new_archives(batch, batch_id)).write.parquet(work)
        parts = self.spark.read.parquet(work)
        for rows, path in (
            (expense_ledger_of(parsed_lines(parts)), self.ledger_path),
            (inventory_of(parts), self.report_path),
        ):
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        remove_run_folder(self.spark, work)

    def start(self, archives: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
        """Starts the stream; with ``available_now`` it stops once the source is drained."""
        writer = archives.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", f"{self.folder}/checkpoint_ledger"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute"
        )
        return [writer.start()]

    def ledger(self) -> DataFrame:
        return self.spark.read.parquet(self.ledger_path).drop("batch_id")

    def report(self) -> DataFrame:
        return self.spark.read.parquet(self.report_path).drop("batch_id")
