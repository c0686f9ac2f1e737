"""Incremental consolidation, validation and enrichment of landing ledger lines.

The source is a stream of ledger lines in landing order; the registry is a
fixed lookup. Each micro-batch is processed with ``foreachBatch``:

1. each tax ID seen for the first time gets the name of its first line in
   this batch; tax IDs named by earlier batches keep that name, so lines that
   arrive later never rename an operator;
2. the registry rows are written under these names with their checks, and
   expense lines are parsed and joined to them;
3. entries are validated; valid ones are enriched and appended to the
   enriched table, rejected ones to the quarantine with their reason;
4. per-batch partial totals are appended for the running reports, and every
   ``snapshot_every`` batches the last snapshot and the partial totals since
   it are folded into a new snapshot, so reading the running totals never
   re-aggregates the whole history.

Every output is a Parquet table partitioned by ``batch_id`` and written with
dynamic partition overwrite, so a micro-batch replayed after a failure
replaces its own rows instead of adding them again. The stream checkpoint
records which batches are done; a restart resumes after the last one.
Nothing is dropped for arriving late: there is no watermark on the periods.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from balancete.operators import consolidate as consolidation
from balancete.operators import enrich as enrichment
from balancete.operators import validate
from balancete.operators.ledger import expense_lines
from balancete.operators.ordering import LINE_ORDER
from balancete.plans.expense_flow import ENRICHED_COLUMNS, EXPENSE_FLOW_SQL, ExpenseFlow
from balancete.schemas import LEDGER_LINES, MONEY_TOTAL

NAMES_SCHEMA = StructType(
    [
        StructField("CNPJ", StringType()),
        StructField("canonical_name", StringType()),
        StructField("batch_id", LongType()),
    ]
)

OPERATOR_TOTALS_SCHEMA = StructType(
    [
        StructField("CNPJ", StringType()),
        StructField("Ano", IntegerType()),
        StructField("Trimestre", IntegerType()),
        StructField("total", MONEY_TOTAL),
        StructField("entries", LongType()),
        StructField("batch_id", LongType()),
    ]
)

REASON_COUNTS_SCHEMA = StructType(
    [
        StructField("Ano", IntegerType()),
        StructField("Trimestre", IntegerType()),
        StructField("motivo_rejeicao", StringType()),
        StructField("entries", LongType()),
        StructField("amount", MONEY_TOTAL),
        StructField("batch_id", LongType()),
    ]
)


def ledger_line_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Ledger lines landing as Parquet files in ``folder`` (optionally only names matching
    ``file_pattern``), read as a stream in arrival order."""
    reader = spark.readStream.schema(LEDGER_LINES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# Batches between two snapshots of the running totals.
SNAPSHOT_EVERY = 50

_OPERATOR_KEYS = ("CNPJ", "Ano", "Trimestre")
_REASON_KEYS = ("Ano", "Trimestre", "motivo_rejeicao")


def _operator_measures() -> list:
    return [
        F.sum("total").cast(MONEY_TOTAL).alias("total"),
        F.sum("entries").cast("long").alias("entries"),
    ]


def _reason_measures() -> list:
    return [
        F.sum("entries").cast("long").alias("entries"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
    ]


class LedgerStreamJob:
    """State and outputs of one incremental ledger ingestion under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        registry: DataFrame,
        folder: str,
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        self.spark = spark
        self.snapshot_every = snapshot_every
        self.registry = registry
        self.folder = folder.rstrip("/")
        self.registry_rows = registry.count()
        self.names_path = f"{self.folder}/canonical_names"
        self.operators_path = f"{self.folder}/named_operators"
        self.enriched_path = f"{self.folder}/enriched"
        self.quarantine_path = f"{self.folder}/quarantine"
        self.totals_path = f"{self.folder}/operator_period_deltas"
        self.reasons_path = f"{self.folder}/rejection_deltas"
        self.totals_snapshot_path = f"{self.folder}/operator_period_snapshots"
        self.reasons_snapshot_path = f"{self.folder}/rejection_snapshots"
        self.checkpoint_path = f"{self.folder}/checkpoint"
        self._schemas = {
            self.names_path: NAMES_SCHEMA,
            self.totals_path: OPERATOR_TOTALS_SCHEMA,
            self.totals_snapshot_path: OPERATOR_TOTALS_SCHEMA,
            self.reasons_path: REASON_COUNTS_SCHEMA,
            self.reasons_snapshot_path: REASON_COUNTS_SCHEMA,
        }
        # The entry tables have the columns that the flow gives for an empty ledger.
        flow = ExpenseFlow(spark.createDataFrame([], LEDGER_LINES), registry)
        flow.registry_rows = self.registry_rows
        operators = consolidation.named_identity(
            registry, spark.createDataFrame([], NAMES_SCHEMA).drop("batch_id"), self.registry_rows
        )
        for path, entries in (
            (self.operators_path, operators),
            (self.enriched_path, flow.enriched_ordered),
            (self.quarantine_path, validate.rejected_entries(flow.validated_ordered)),
        ):
            self._schemas[path] = StructType([*entries.schema.fields, StructField("batch_id", LongType())])
        for path, schema in self._schemas.items():
            spark.createDataFrame([], schema).write.mode("append").partitionBy(
                "batch_id"
            ).parquet(path)

    def _state(self, path: str) -> DataFrame:
        """A batch-partitioned state table, read with its declared schema."""
        return self.spark.read.schema(self._schemas[path]).parquet(path)

    def _batch(self, path: str, batch_id: int) -> DataFrame:
        """The rows that a batch has written, from its own folder alone; it may have written none."""
        fields = [field for field in self._schemas[path].fields if field.name != "batch_id"]
        try:
            return self.spark.read.schema(StructType(fields)).parquet(f"{path}/batch_id={batch_id}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], StructType(fields))

    def known_names(self, batch_id: int) -> DataFrame:
        """Names given by batches before ``batch_id``."""
        names = self._state(self.names_path)
        return names.filter(F.col("batch_id") < batch_id).select("CNPJ", "canonical_name")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        known = self.known_names(batch_id).select(F.col("CNPJ").alias("cnpj"))
        unnamed = self.registry.join(known, "cnpj", "left_anti")
        first_seen = consolidation.names_from_first_lines(expense_lines(batch), unnamed, self.registry_rows)
        _write_batch(first_seen, self.names_path, batch_id)
        names = self._state(self.names_path).filter(F.col("batch_id") <= batch_id)
        _write_batch(
            consolidation.named_identity(
                self.registry, names.select("CNPJ", "canonical_name"), self.registry_rows
            ),
            self.operators_path,
            batch_id,
        )
        identified = consolidation.join_identity(
            consolidation.parsed_expense_lines(batch),
            self._batch(self.operators_path, batch_id),
            self.registry_rows,
        )
        consolidated = consolidation.finish_consolidation(identified).select(
            *consolidation.CONSOLIDATED_COLUMNS,
            *LINE_ORDER,
            consolidation.CNPJ_VALID,
            consolidation.NAME_BLANK,
        )
        validated = validate.with_rejection_reason(consolidated)
        enriched = enrichment.enrich(
            validate.valid_entries(validated), self.registry, self.registry_rows
        )
        _write_batch(enriched, self.enriched_path, batch_id)
        _write_batch(validate.rejected_entries(validated), self.quarantine_path, batch_id)
        _write_batch(
            self._batch(self.enriched_path, batch_id).groupBy(*_OPERATOR_KEYS).agg(
                F.sum("ValorDespesas").cast(MONEY_TOTAL).alias("total"),
                F.count(F.lit(1)).alias("entries"),
            ),
            self.totals_path,
            batch_id,
        )
        valid = self._batch(self.totals_path, batch_id).select(
            "Ano", "Trimestre", F.lit(None).cast("string").alias("motivo_rejeicao"), "entries", F.col("total").alias("amount")
        )
        rejected = self._batch(self.quarantine_path, batch_id).groupBy(*_REASON_KEYS).agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum("ValorDespesas").cast(MONEY_TOTAL).alias("amount"),
        )
        _write_batch(
            valid.groupBy(*_REASON_KEYS).agg(*_reason_measures()).unionByName(rejected),
            self.reasons_path,
            batch_id,
        )
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._snapshot(
                self.totals_path, self.totals_snapshot_path, _OPERATOR_KEYS, _operator_measures, batch_id
            )
            self._snapshot(
                self.reasons_path, self.reasons_snapshot_path, _REASON_KEYS, _reason_measures, batch_id
            )

    def _latest_snapshot(self, snapshot_path: str, before: int | None = None) -> int | None:
        """Batch id of the newest snapshot (older than ``before`` if given), or None."""
        snapshots = self._state(snapshot_path)
        if before is not None:
            snapshots = snapshots.filter(F.col("batch_id") < before)
        return snapshots.agg(F.max("batch_id")).first()[0]

    def _merged(self, delta_path, snapshot_path, keys, measures, upto: int | None = None) -> DataFrame:
        """The last snapshot plus the deltas after it, merged.

        With ``upto`` (when writing the snapshot of that batch) only snapshots
        strictly older than ``upto`` and deltas up to it are used, so a
        replayed batch rebuilds its snapshot from the same inputs.
        """
        base = self._latest_snapshot(snapshot_path, before=upto)
        deltas = self._state(delta_path)
        if upto is not None:
            deltas = deltas.filter(F.col("batch_id") <= upto)
        parts = deltas
        if base is not None:
            snapshot = self._state(snapshot_path).filter(F.col("batch_id") == base)
            parts = snapshot.unionByName(deltas.filter(F.col("batch_id") > base))
        return parts.groupBy(*keys).agg(*measures()).select(
            *[f.name for f in self._schemas[delta_path].fields if f.name != "batch_id"]
        )

    def _snapshot(self, delta_path, snapshot_path, keys, measures, batch_id: int) -> None:
        merged = self._merged(delta_path, snapshot_path, keys, measures, upto=batch_id)
        _write_batch(merged, snapshot_path, batch_id)

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Starts the stream; with ``available_now`` it stops once the source is drained."""
        writer = lines.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint_path
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="30 seconds"
        )
        return writer.start()

    def enriched(self) -> DataFrame:
        return self._state(self.enriched_path).select(*ENRICHED_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._state(self.quarantine_path).select(
            *consolidation.CONSOLIDATED_COLUMNS, "motivo_rejeicao"
        )

    def operator_period_totals(self) -> DataFrame:
        """Running valid totals per (CNPJ, year, quarter): snapshot plus newer deltas."""
        return self._merged(
            self.totals_path, self.totals_snapshot_path, _OPERATOR_KEYS, _operator_measures
        )

    def rejection_counts(self) -> DataFrame:
        """Running entries and amounts per (year, quarter, reason), valid as null reason."""
        merged = self._merged(
            self.reasons_path, self.reasons_snapshot_path, _REASON_KEYS, _reason_measures
        )
        return merged.withColumn(
            "amount", F.coalesce(F.col("amount"), F.lit(0).cast(MONEY_TOTAL))
        )


ENRICHED_PERIOD_TOTALS_SQL = EXPENSE_FLOW_SQL + """
SELECT "CNPJ", "Ano", "Trimestre", CAST(sum("ValorDespesas") AS DECIMAL(25,2)) AS total, count(*) AS entries
FROM enriched GROUP BY "CNPJ", "Ano", "Trimestre"
"""
