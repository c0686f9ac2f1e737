"""Runs that publish tables: the expense flow, the star schema, archive ingestion.

Each run writes whole tables with ``overwrite``, so a rerun after a stop
replaces any partial output instead of adding to it. Row counts for the audit
are gathered with ``DataFrame.observe`` while the tables are written, so no
table is scanned again just to count it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from balancete.functions.amounts import brl_amount_unreadable
from balancete.operators import reports, star, validate
from balancete.operators.enrich import enrich
from balancete.operators.ledger import EXPENSE_ACCOUNT_PREFIX
from balancete.operators.validate import REASON_AMOUNT, REASON_CNPJ, REASON_NAME
from balancete.plans.expense_flow import ENRICHED_COLUMNS, ExpenseFlow
from balancete.operators.manifest import latest_files, pending_files
from balancete.sources import delimited
from balancete.plans.workspace import new_run_folder, remove_run_folder
from balancete.sources.archives import archive_parts, expense_ledger_of, inventory_of, parsed_lines
from balancete.sources.listings import listing_links


class OrphanFactError(RuntimeError):
    """Raised when published fact rows have no dimension row."""


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def publish_star_schema(
    spark: SparkSession, enriched_ordered: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Writes the fact (partitioned by quarter) and the dimension; checks for orphans.

    Both tables are replaced in full. Returns the published (fact, dimension).
    """
    fact_path, dim_path = f"{folder}/fact_despesas", f"{folder}/dim_operadoras"
    built_dimension, built_fact = star.build_dimension(enriched_ordered), star.build_fact(enriched_ordered)
    _write(built_dimension, dim_path)
    # One task for each quarter, more for a large one, so that quarters have few files.
    _write(built_fact.hint("rebalance", "data_referencia"), fact_path, partition_by="data_referencia")
    fact = spark.read.schema(built_fact.schema).parquet(fact_path)
    dimension = spark.read.schema(built_dimension.schema).parquet(dim_path)
    orphans = star.orphan_facts(fact, dimension).limit(1).count()
    if orphans:
        raise OrphanFactError("fact rows without a dimension row were published")
    return fact.select(*star.FACT_COLUMNS), dimension.select(*star.DIMENSION_COLUMNS)


@dataclass
class PipelineRun:
    """Published tables of one expense-flow run and its audit counts."""

    folder: str
    counts: dict[str, int]

    def audit(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            list(self.counts.items()), "measure string, n long"
        )


AUDIT_MEASURES = (
    "lines_read",
    "expense_lines",
    "consolidated",
    "valid",
    "rejected",
    "rejected_cnpj",
    "rejected_amount",
    "rejected_name",
    "enriched",
    "registry_rows",
    "registry_cnpjs",
    "summary_groups",
    "fact_rows",
    "dimension_rows",
    "unknown_period",
    "unparsed_amounts",
)


def run_expense_pipeline(
    spark: SparkSession, ledger: DataFrame, registry: DataFrame, folder: str
) -> PipelineRun:
    """Cleaning, validation, enrichment, summary and star load, written under ``folder``.

    Writes, in order: the consolidated table (also as compressed CSV), the
    valid table and the quarantine (both validated from the written
    consolidated table; the rules are column expressions, so each output
    re-evaluates them instead of reading an intermediate table), the enriched
    table, the summary (also as one compressed CSV file) and the star schema.
    Returns the audit counts.
    """
    flow = ExpenseFlow(ledger, registry)

    consolidated_path = f"{folder}/consolidated"
    _write(flow.consolidated_ordered, consolidated_path)
    consolidated = spark.read.schema(flow.consolidated_ordered.schema).parquet(consolidated_path)
    delimited.export_compressed_csv(
        consolidated.select(*flow.consolidated.columns), f"{folder}/consolidated_csv_gz"
    )

    validated = validate.with_rejection_reason(consolidated)
    valid_obs, rejected_obs = Observation("valid"), Observation("rejected")
    _write(
        validate.valid_entries(validated)
        .select(*flow.consolidated.columns)
        .observe(valid_obs, F.count(F.lit(1)).alias("valid")),
        f"{folder}/valid",
    )
    reason = F.col("motivo_rejeicao")
    _write(
        validate.rejected_entries(validated)
        .select(*flow.consolidated.columns, "motivo_rejeicao")
        .observe(
            rejected_obs,
            F.count(F.lit(1)).alias("rejected"),
            F.count_if(reason == REASON_CNPJ).alias("rejected_cnpj"),
            F.count_if(reason == REASON_AMOUNT).alias("rejected_amount"),
            F.count_if(reason == REASON_NAME).alias("rejected_name"),
        ),
        f"{folder}/rejected",
    )

    enriched_path = f"{folder}/enriched"
    enriched = enrich(validate.valid_entries(validated), registry, flow.registry_rows)
    _write(enriched, enriched_path)
    enriched_ordered = spark.read.schema(enriched.schema).parquet(enriched_path)
    enriched = enriched_ordered.select(*ENRICHED_COLUMNS)

    summary_path = f"{folder}/summary"
    summary = reports.summarize_by_name_and_state(enriched)
    _write(summary, summary_path)
    summary = spark.read.schema(summary.schema).parquet(summary_path)
    delimited.export_compressed_csv(summary, f"{folder}/summary_csv_gz", single_file=True)

    fact, dimension = publish_star_schema(spark, enriched_ordered, folder)

    consolidated_stats = consolidated.agg(
        F.count(F.lit(1)).alias("consolidated"),
        F.count_if((F.col("Ano") == 0) | (F.col("Trimestre") == 0)).alias("unknown_period"),
    ).first()
    registry_stats = registry.agg(
        F.count(F.lit(1)).alias("registry_rows"),
        F.count_distinct("cnpj").alias("registry_cnpjs"),
    ).first()
    is_expense = F.col("cd_conta_contabil").startswith(EXPENSE_ACCOUNT_PREFIX)
    ledger_stats = ledger.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(is_expense).alias("expense_lines"),
        F.count_if(is_expense & brl_amount_unreadable(F.col("vl_saldo_final"))).alias(
            "unparsed_amounts"
        ),
    ).first()
    counts = {
        **ledger_stats.asDict(),
        "consolidated": consolidated_stats["consolidated"],
        "unknown_period": consolidated_stats["unknown_period"],
        **valid_obs.get,
        **rejected_obs.get,
        "enriched": enriched.count(),
        "registry_rows": registry_stats["registry_rows"],
        "registry_cnpjs": registry_stats["registry_cnpjs"],
        "summary_groups": summary.count(),
        "fact_rows": fact.count(),
        "dimension_rows": dimension.count(),
    }
    ordered = {m: int(counts[m]) for m in AUDIT_MEASURES}
    run = PipelineRun(folder, ordered)
    _write(run.audit(spark), f"{folder}/audit_counts")
    return run


def ingest_archives(
    spark: SparkSession, archives: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Extracts every archive into the ledger table and writes the member report.

    Corrupt archives and unreadable members are listed in the report and
    skipped. The archives are opened once: their members, cut into chunks, are
    written first, and both tables come from those. Returns (ledger, report), both
    read back from ``folder``.
    """
    report_path, ledger_path = f"{folder}/archive_report", f"{folder}/archive_ledger"
    parts_path = new_run_folder(spark, "archive-parts")
    archive_parts(archives).write.parquet(parts_path)
    parts = spark.read.parquet(parts_path)
    _write(inventory_of(parts), report_path)
    _write(expense_ledger_of(parsed_lines(parts)), ledger_path)
    remove_run_folder(spark, parts_path)
    return spark.read.parquet(ledger_path), spark.read.parquet(report_path)


def publish_archive_manifest(
    spark: SparkSession, pages: DataFrame, landed: DataFrame, folder: str
) -> DataFrame:
    """Writes the manifest of latest files and returns those not yet landed."""
    manifest_path = f"{folder}/latest_files"
    _write(latest_files(listing_links(pages)), manifest_path)
    return pending_files(spark.read.parquet(manifest_path), landed)
