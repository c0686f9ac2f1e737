"""Running expense totals in which a restated line replaces its old amount.

Each micro-batch looks up the versions that its lines replace and appends both to
a table of changes: the new version with the sign 1, the replaced one with -1.
Changes are partitioned by a bucket of the file that a line comes from, so only
the buckets of the files that landed are read. A version that is no later than the
one known changes nothing, so copies count once in whatever order lines arrive.

Totals are the summed changes of each registration number and period. The registry
is applied when they are read. Only where registry rows of one tax ID differ in
whether their name is valid does the tax ID's first line matter, and only then are
its lines read.

Both tables are written by batch with dynamic partition overwrite, so a batch
that is replayed after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from balancete.functions.amounts import parse_brl_amount
from balancete.functions.periods import lineage_quarter, lineage_year
from balancete.functions.text import is_blank_name
from balancete.operators.consolidate import CNPJ_VALID, names_from_first_lines, registry_identity
from balancete.operators.ledger import EXPENSE_ACCOUNT_PREFIX
from balancete.operators.settlement import LINE_KEY, settle_ledger
from balancete.plans.expense_flow import EXPENSE_FLOW_SQL
from balancete.plans.sizing import bounded_broadcast
from balancete.schemas import LEDGER_LINES, MONEY, MONEY_TOTAL

BUCKETS = 256

VERSION = ("loaded_at", "reg_ans", "expense", "amount")
CHANGES_SCHEMA = (
    StructType([field for field in LEDGER_LINES.fields if field.name in (*LINE_KEY, "loaded_at", "reg_ans")])
    .add("expense", "boolean").add("amount", MONEY).add("sign", "integer").add("bucket", "integer").add("batch_id", "long")
)
TOTALS_SCHEMA = (
    StructType().add("reg_ans", "string").add("Ano", "integer").add("Trimestre", "integer")
    .add("total", MONEY_TOTAL).add("entries", "long").add("batch_id", "long")
)


class SettledTotalsJob:
    """The changes and totals of one stream of ledger lines, kept under ``folder``."""

    def __init__(self, spark: SparkSession, registry: DataFrame, folder: str):
        self.spark, self.registry, self.registry_rows = spark, registry, registry.count()
        self.folder = folder.rstrip("/")
        self._write(spark.createDataFrame([], CHANGES_SCHEMA), "changes", "batch_id", "bucket")
        self._write(spark.createDataFrame([], TOTALS_SCHEMA), "totals", "batch_id")

    def _write(self, rows: DataFrame, name: str, *partitions: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partitions).parquet(f"{self.folder}/{name}")

    def _changes(self) -> DataFrame:
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(f"{self.folder}/changes")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("archive", "member"), F.lit(BUCKETS)).cast("int").alias("bucket")
        amount = parse_brl_amount(F.col("vl_saldo_final")).alias("amount")
        expense = F.coalesce(F.col("cd_conta_contabil").startswith(EXPENSE_ACCOUNT_PREFIX), F.lit(False)).alias("expense")
        new = settle_ledger(batch).select(*LINE_KEY, bucket, F.struct("loaded_at", "reg_ans", expense, amount).alias("new"))
        touched = F.broadcast(new.select("bucket").distinct())  # no more than there are buckets
        known = self._changes().filter((F.col("batch_id") < batch_id) & (F.col("sign") == 1)).join(touched, "bucket", "left_semi")
        old = known.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*VERSION), F.struct("loaded_at")).alias("old"))
        later = F.col("old").isNull() | (F.struct("new.loaded_at") > F.struct("old.loaded_at"))
        sides = F.array(
            F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")),
            F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")),
        )
        changes = (
            new.join(old, list(LINE_KEY), "left").filter(later)
            .select(*LINE_KEY, "bucket", F.explode(sides).alias("side")).filter("side.version is not null")
            .select(*LINE_KEY, "side.version.*", "side.sign", "bucket", F.lit(batch_id).cast("long").alias("batch_id"))
        )
        self._write(changes.hint("rebalance", "bucket"), "changes", "batch_id", "bucket")
        entries = self._changes().filter((F.col("batch_id") == batch_id) & F.col("expense") & (F.col("amount") > 0))
        period = [lineage_year(F.col("member")).alias("Ano"), lineage_quarter(F.col("member")).alias("Trimestre")]
        totals = entries.groupBy("reg_ans", *period).agg(
            F.sum(F.col("amount") * F.col("sign")).cast(MONEY_TOTAL).alias("total"), F.sum("sign").alias("entries")
        )
        self._write(totals.withColumn("batch_id", F.lit(batch_id).cast("long")), "totals", "batch_id")

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Starts the stream; with ``available_now`` it stops once the source is drained."""
        writer = lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()

    def _valid_registrations(self) -> DataFrame:
        """Registry rows (``reg_ans``, ``CNPJ``) whose entries pass the rules on tax ID and name."""
        rows = registry_identity(self.registry).filter(CNPJ_VALID).withColumn("named", ~is_blank_name(F.col("RazaoSocial")))
        kinds = F.count_distinct(F.struct("named", F.isnull("RazaoSocial")))
        mixed = rows.groupBy("CNPJ").agg(kinds.alias("kinds")).filter("kinds > 1").select("CNPJ")
        numbers = rows.join(mixed, "CNPJ", "left_semi").select(F.col("registro_operadora").alias("reg_ans")).distinct()
        lines = self._changes().filter("expense").join(bounded_broadcast(numbers, self.registry_rows), "reg_ans", "left_semi")
        lines = lines.groupBy("reg_ans", *LINE_KEY, "loaded_at").agg(F.sum("sign").alias("n")).filter("n > 0")
        names = names_from_first_lines(lines, self.registry, self.registry_rows)
        name = F.coalesce("canonical_name", "RazaoSocial")
        return (
            rows.join(names.join(mixed, "CNPJ", "left_semi"), "CNPJ", "left").filter(~is_blank_name(name))
            .select(F.col("registro_operadora").alias("reg_ans"), "CNPJ")
        )

    def totals(self) -> DataFrame:
        """Total and entries of each (CNPJ, year, quarter) that has valid entries now."""
        sums = [F.sum("total").cast(MONEY_TOTAL).alias("total"), F.sum("entries").alias("entries")]
        kept = self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.folder}/totals").groupBy("reg_ans", "Ano", "Trimestre").agg(*sums)
        valid = bounded_broadcast(self._valid_registrations(), self.registry_rows)
        return kept.join(valid, "reg_ans").groupBy("CNPJ", "Ano", "Trimestre").agg(*sums).filter("entries > 0")


SETTLED_TOTALS_SQL = EXPENSE_FLOW_SQL.replace("FROM ledger_lines", """FROM (
        SELECT * FROM (SELECT DISTINCT * FROM ledger_lines)
        QUALIFY row_number() OVER (PARTITION BY archive, member, line_no ORDER BY loaded_at DESC) = 1)""") + """
SELECT "CNPJ", "Ano", "Trimestre", CAST(sum("ValorDespesas") AS DECIMAL(25,2)) AS total, count(*) AS entries
FROM enriched GROUP BY "CNPJ", "Ano", "Trimestre"
"""
