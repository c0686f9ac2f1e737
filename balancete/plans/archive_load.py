"""Fetched archives taken all the way into the published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.periods import lineage_quarter, lineage_year
from balancete.operators import consolidate, star, validate
from balancete.operators.enrich import enrich
from balancete.plans.expense_flow import ENRICHED_COLUMNS, ExpenseFlow
from balancete.plans.workspace import new_run_folder, remove_run_folder
from balancete.sources.archives import archive_parts, expense_ledger_of, inventory_of, parsed_lines

ARCHIVE_ORDER = ("archive_id", "member_no", "record_no", "snapshot_at")
LANDED = 0  # the archive id under which the entries of landed lines are published


def _published(rows: DataFrame, path: str) -> DataFrame:
    """Writes rows by archive, in place of what an earlier run wrote for the same archives."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("archive_id").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def validated_archive_entries(lines: DataFrame, flow: ExpenseFlow) -> DataFrame:
    """Archive lines consolidated and validated as the ledger's are.

    A tax ID that the ledger has keeps its name from there; any other takes that
    of its first line in the archives.
    """
    entries = lines.select(
        *ARCHIVE_ORDER[:3],
        "reg_ans",
        F.col("vl_saldo_final").alias("ValorDespesas"),
        lineage_quarter(F.col("arquivo_origem")).alias("Trimestre"),
        lineage_year(F.col("arquivo_origem")).alias("Ano"),
    )
    identified = consolidate.attach_identity(entries, flow.registry, flow.registry_rows)
    known = flow.canonical_names
    new = consolidate.canonical_names(identified, ARCHIVE_ORDER).join(known, "CNPJ", "left_anti")
    named = consolidate.apply_canonical_names(identified, known.unionByName(new), flow.registry_rows)
    return validate.with_rejection_reason(consolidate.finish_consolidation(named))


def load_archives(spark: SparkSession, archives: DataFrame, flow: ExpenseFlow, folder: str) -> DataFrame:
    """Adds the expense entries of ``archives`` to the star schema under ``folder``.

    Writes the archive report, the quarantine, the valid entries, the fact table
    and the dimension. The first four are partitioned by archive, so loading an
    archive again replaces its rows. Returns the valid entries of these archives.
    """
    work = new_run_folder(spark, "archive-load")
    archive_parts(archives).write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")
    _published(inventory_of(parts), f"{folder}/archive_report")
    lines = expense_ledger_of(parsed_lines(parts), "member_no", "record_no")
    validated_archive_entries(lines, flow).write.parquet(f"{work}/validated")
    validated = spark.read.parquet(f"{work}/validated")
    rejected = validate.rejected_entries(validated).select("archive_id", *flow.validated.columns)
    _published(rejected, f"{folder}/archive_rejected")
    enriched = enrich(validate.valid_entries(validated), flow.registry, flow.registry_rows)
    entries = _published(enriched.select(*ARCHIVE_ORDER, *ENRICHED_COLUMNS), f"{folder}/archive_entries")

    landed = flow.enriched_ordered
    fact = star.build_fact(landed).withColumn("archive_id", F.lit(LANDED).cast("long"))
    _published(fact, f"{folder}/fact_despesas")
    ids = archives.select("archive_id").distinct()
    loaded = entries.join(ids, "archive_id", "left_semi")
    _published(star.build_fact(loaded, "archive_id"), f"{folder}/fact_despesas")
    dimension = star.build_dimension(landed)
    added = star.build_dimension(entries, ARCHIVE_ORDER).join(dimension, "cnpj", "left_anti")
    dimension.unionByName(added).write.mode("overwrite").parquet(f"{folder}/dim_operadoras")
    remove_run_folder(spark, work)
    return loaded.select("archive_id", *ENRICHED_COLUMNS)
