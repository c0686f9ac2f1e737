"""Named jobs over a folder of input tables, one function per job.

Each function takes a session and the folder holding ``<table>.parquet`` files
and returns the job's result as a DataFrame. Jobs that publish tables or run
streams write under the session's checkpoint folder (see ``plans.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.formatting import format_brl_money, format_dmy_date
from balancete.operators import (
    audit,
    ledger,
    ledger_checks,
    lookups,
    manifest,
    reachability,
    registry_history,
    repairs,
    reports,
    settlement,
    star,
    trends,
    validate,
)
from balancete.operators import enrich as enrichment
from balancete.operators.enrich import REGISTRY_BY_CNPJ_COLUMNS
from balancete.operators.similar_names import similar_names
from balancete.plans import publish
from balancete.plans.archive_load import load_archives
from balancete.plans.expense_flow import CONSOLIDATED_SQL, EXPENSE_FLOW_SQL, FACT_SQL, ExpenseFlow
from balancete.plans.workspace import new_run_folder, remove_run_folder
from balancete.schemas import CONSOLIDATED
from balancete.sources import archives as archive_source
from balancete.sources import delimited, listings
from balancete.sources.tables import TableFolder


def _flow(spark: SparkSession, folder: str) -> ExpenseFlow:
    """A lazy flow: for jobs that read one branch of it."""
    return ExpenseFlow.from_folder(spark, folder)


def _written(frame: DataFrame, path: str) -> DataFrame:
    """Writes a table, replacing an earlier one, and reads it back with the same columns."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _operator_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """The totals of each operator quarter, written once: all that the reports read."""
    quarters = star.operator_quarters(_flow(spark, folder).enriched_ordered)
    return _written(quarters, f"{new_run_folder(spark, 'operator-quarters')}/operator_quarters")


# Raw ledger column jobs -------------------------------------------------------


def parse_brl_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger line's closing balance parsed from Brazilian-format text."""
    return ledger.parsed_amounts(TableFolder(spark, folder).ledger_lines())


def coerce_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger line's closing balance read as dot-decimal text, junk as 0."""
    return ledger.coerced_amounts(TableFolder(spark, folder).ledger_lines())


def lineage_period(spark: SparkSession, folder: str) -> DataFrame:
    """Filing quarter and year of each ledger member name, with its line count."""
    return ledger.member_periods(TableFolder(spark, folder).ledger_lines())


def quarter_start_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's lineage year and quarter as the quarter's first day."""
    return ledger.member_quarter_dates(TableFolder(spark, folder).ledger_lines())


def expense_ledger_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The expense ledger of landed lines: expense accounts, parsed amounts, lineage.

    Like all jobs with an ``output`` folder, it writes its table there, in place
    of an earlier one, or else in a new folder for each run.
    """
    output = output or new_run_folder(spark, "expense-ledger")
    return _written(ledger.expense_ledger(TableFolder(spark, folder).ledger_lines()), f"{output}/expense_ledger")


def settle_ledger(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every filed ledger line once, at its latest restated version."""
    output = output or new_run_folder(spark, "settled-ledger")
    return _written(settlement.settle_ledger(TableFolder(spark, folder).ledger_lines()), f"{output}/settled_ledger")


def account_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Expense totals, lines and operators per filing period and account group."""
    return ledger.account_group_totals(TableFolder(spark, folder).ledger_lines())


# Expense flow -----------------------------------------------------------------


def consolidate_expenses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Consolidated entries: tax ID, canonical name, year, quarter, nonzero amount.

    Also delivered as compressed CSV.
    """
    output = output or new_run_folder(spark, "consolidated")
    consolidated = _written(_flow(spark, folder).consolidated, f"{output}/consolidated")
    delimited.export_compressed_csv(consolidated, f"{output}/consolidated_csv_gz")
    return consolidated


def validate_expenses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Consolidated entries with the first failing rule's reason (null if valid).

    Writes the valid entries and, with their reasons, the rejected ones.
    """
    output = output or new_run_folder(spark, "validated")
    work = new_run_folder(spark, "all-validated")
    validated = _written(_flow(spark, folder).validated, work)
    valid = _written(validate.valid_entries(validated), f"{output}/valid")
    rejected = _written(validate.rejected_entries(validated), f"{output}/rejected")
    remove_run_folder(spark, work)
    return valid.withColumn("motivo_rejeicao", F.lit(None).cast("string")).unionByName(rejected)


def enrich_valid_expenses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Valid entries with category, registration number and state from the registry."""
    output = output or new_run_folder(spark, "enriched")
    return _written(_flow(spark, folder).enriched, f"{output}/enriched")


def summarize_expenses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Names by state ranked on total expenses, with mean, deviation and count.

    Also delivered as one compressed CSV file.
    """
    output = output or new_run_folder(spark, "summary")
    summary = _written(reports.summarize_by_name_and_state(_flow(spark, folder).enriched).coalesce(1), f"{output}/summary")
    delimited.export_compressed_csv(summary, f"{output}/summary_csv_gz", single_file=True)
    return summary


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Expense totals per operator period before and after repeats and restatements are settled."""
    flow = _flow(spark, folder)
    settled = ExpenseFlow(settlement.settle_ledger(flow.ledger), flow.registry)
    return settlement.restatement_impact(flow.enriched, settled.enriched)


def operator_quarter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters in which an operator's filing seems to be missing."""
    return settlement.operator_quarter_gaps(_operator_quarters(spark, folder))


def expense_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator quarter's distance from the operator's usual quarter, in standard deviations."""
    return trends.expense_volatility(_operator_quarters(spark, folder))


def expense_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter from which each operator's spending stays at another level."""
    return trends.expense_level_shifts(_operator_quarters(spark, folder))


def expense_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of expense entries for every span of quarters."""
    sketches = trends.quarter_sketches(_flow(spark, folder).enriched)
    return trends.quantiles_of_spans(_written(sketches, f"{new_run_folder(spark, 'quarter-sketches')}/sketches"))


def recover_filing_periods(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Valid entries dated from the file's name or the line's date where the lineage has no period."""
    output = output or new_run_folder(spark, "recovered-periods")
    flow = ExpenseFlow.from_folder(spark, folder, carried=["data"])
    return _written(repairs.recover_periods(flow.enriched_ordered), f"{output}/fact_despesas")


def repair_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantined entries that pass validation once damaged identifiers are repaired.

    Also writes the quarantine that remains.
    """
    output, work = output or new_run_folder(spark, "repaired"), new_run_folder(spark, "tried-repairs")
    flow = ExpenseFlow.from_folder(spark, folder, carried=["reg_ans"])
    rejected = validate.rejected_entries(flow.validated_ordered)
    tried = _written(repairs.repair_quarantine(rejected, flow.registry, flow.canonical_names, flow.registry_rows), work)
    remaining = tried.filter(F.size("repaired") == 0).select(*flow.validated.columns)
    remaining.write.mode("overwrite").parquet(f"{output}/rejected")
    repaired = tried.select("Trimestre", "Ano", "ValorDespesas", F.explode("repaired").alias("entry"))
    repaired = repaired.select("entry.CNPJ", "entry.RazaoSocial", "Trimestre", "Ano", "ValorDespesas", "entry.reparo")
    repaired = _written(repaired, f"{output}/repaired")
    remove_run_folder(spark, work)
    return repaired


def registry_as_of_expenses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Expense lines with the registry data known when they landed."""
    output = output or new_run_folder(spark, "registry-as-of")
    flow = _flow(spark, folder)
    return _written(registry_history.registry_as_of(flow.ledger, flow.registry, flow.registry_rows), f"{output}/expense_lines")


def operator_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tax ID with a valid expense: name, state and category."""
    return _flow(spark, folder).dimension


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each expense fact with its operator's name, state and category."""
    return ExpenseFlow.from_folder(spark, folder, new_run_folder(spark, "expense-flow")).star


# Reports ----------------------------------------------------------------------


def operator_quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total expenses per operator tax ID and quarter, with the operator's name."""
    return reports.operator_quarter_totals(_operator_quarters(spark, folder))


def market_quarter_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean expense entry of the whole market per quarter."""
    return reports.market_quarter_mean(_operator_quarters(spark, folder))


def _market_comparison(spark: SparkSession, folder: str) -> DataFrame:
    quarters = _operator_quarters(spark, folder)
    return reports.market_comparison(reports.operator_quarter_totals(quarters), reports.market_quarter_mean(quarters))


def market_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Operator quarters flagged when their total beats the market's mean entry."""
    return _market_comparison(spark, folder).select(
        "cnpj", "data_referencia", "total", "media_mercado", "acima"
    )


def above_market_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Tax IDs above the market mean entry in at least two quarters."""
    return reports.above_market_operators(_market_comparison(spark, folder))


def above_market_top_names(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten names by above-market operator quarters, namesakes pooled."""
    return reports.above_market_top_names(_market_comparison(spark, folder))


def global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total and mean entry over all published facts."""
    return reports.global_kpis(_operator_quarters(spark, folder))


def period_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's totals in the market's first and last quarter, with growth."""
    return reports.period_endpoints(_operator_quarters(spark, folder))


def top_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The five operators with the highest growth between first and last quarter."""
    return reports.top_growth(period_endpoints(spark, folder))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The five states with the highest totals, mean per entry and operators."""
    return reports.top_states(_operator_quarters(spark, folder))


def top_operators(spark: SparkSession, folder: str) -> DataFrame:
    """The five names with the highest totals, all states and tax IDs pooled."""
    return reports.top_operators(_operator_quarters(spark, folder))


def approx_top_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top five names by total, summed in floating point."""
    return reports.approx_top_operators(_operator_quarters(spark, folder))


def state_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Total expenses for every known state, largest first."""
    return reports.state_distribution(_operator_quarters(spark, folder))


def approx_state_operator_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct operators per known state, from a HyperLogLog++ sketch."""
    return reports.approx_state_operator_counts(_operator_quarters(spark, folder))


def quarterly_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, entries and distinct operators per state and quarter."""
    return reports.totals_by_period(_operator_quarters(spark, folder), "uf")


def modality_quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, entries and distinct operators per business category and quarter."""
    return reports.totals_by_period(_operator_quarters(spark, folder), "modalidade")


def statistics_document(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The dashboard's statistics record: KPIs, top five names, state distribution.

    Also delivered as a JSON document.
    """
    output = output or new_run_folder(spark, "statistics")
    record = _written(reports.statistics_document(_operator_quarters(spark, folder)), f"{output}/statistics")
    delimited.export_json_document(record, f"{output}/statistics_json")
    return record


def rejected_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined entries and amounts per tax ID and reason."""
    return reports.rejected_by_operator(_flow(spark, folder).rejected)


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Validated entries and amounts per period and reason, valid included."""
    return reports.rejection_reason_counts(_flow(spark, folder).validated)


# Lookups ----------------------------------------------------------------------


def search_operators(spark: SparkSession, folder: str, term: str | None = "saude") -> DataFrame:
    """Operators whose name or tax ID contains ``term`` (SQL LIKE, ASCII case folding)."""
    return lookups.search_operators(_flow(spark, folder).dimension, term)


def operator_listing(
    spark: SparkSession,
    folder: str,
    page: int = 1,
    limit: int = 10,
    term: str | None = None,
) -> DataFrame:
    """One page of the operator list, filtered and sorted by name, with totals."""
    return lookups.operator_listing(star.operators_of(_operator_quarters(spark, folder)), page, limit, term)


def lookup_operator(spark: SparkSession, folder: str, cnpj: str | None = None) -> DataFrame:
    """The dimension row of one tax ID (default: the smallest tax ID present)."""
    dimension = star.operators_of(_operator_quarters(spark, folder))
    key = cnpj if cnpj is not None else lookups.first_cnpj(dimension)
    return lookups.lookup_operator(dimension, key)


def operator_history(spark: SparkSession, folder: str, cnpj: str | None = None) -> DataFrame:
    """All expense entries of one operator, newest first (default: smallest tax ID)."""
    dimension = star.operators_of(_operator_quarters(spark, folder))
    key = cnpj if cnpj is not None else lookups.first_cnpj(dimension)
    return lookups.operator_history(_flow(spark, folder).fact, dimension, key)


# Audits -----------------------------------------------------------------------


def account_rollup_check(spark: SparkSession, folder: str) -> DataFrame:
    """Expense accounts whose sub-accounts were filed as well, with both balances."""
    return ledger_checks.account_rollup_check(settlement.settle_ledger(TableFolder(spark, folder).ledger_lines()))


def opening_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balances of accounts beside their closing balances of the quarter before."""
    return ledger_checks.opening_balance_check(settlement.settle_ledger(TableFolder(spark, folder).ledger_lines()))


def duplicate_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines that landed more than once, identical in every column."""
    return audit.duplicate_lines(TableFolder(spark, folder).ledger_lines())


def restated_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines that landed again later, with first and latest balance text."""
    return audit.restated_lines(TableFolder(spark, folder).ledger_lines())


def amount_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Expense lines whose amount text reads as nothing, per member and text."""
    return audit.amount_parse_failures(TableFolder(spark, folder).ledger_lines())


def unmatched_operator_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Registration numbers on expense lines with no registry row."""
    flow = _flow(spark, folder)
    return audit.unmatched_operator_lines(flow.ledger, flow.registry, flow.registry_rows)


def late_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Expense lines landing more than 75 days after their quarter, per operator and period."""
    return audit.late_landing_lines(TableFolder(spark, folder).ledger_lines())


def similar_operator_names(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """Pairs of legal names in the registry that differ only in spelling."""
    return similar_names(TableFolder(spark, folder).operator_registry(), max_edits)


def registry_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Registration numbers whose name, state or category changed between snapshots."""
    return audit.registry_snapshot_changes(TableFolder(spark, folder).operator_registry())


def registry_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Registration numbers that occur more than once in the registry."""
    return audit.registry_key_conflicts(TableFolder(spark, folder).operator_registry())


def registry_by_cnpj(spark: SparkSession, folder: str) -> DataFrame:
    """The registry reduced to one row per tax ID text (first registration)."""
    reduced = enrichment.registry_by_cnpj(TableFolder(spark, folder).operator_registry())
    return reduced.select(*REGISTRY_BY_CNPJ_COLUMNS)


def validate_cnpj(spark: SparkSession, folder: str) -> DataFrame:
    """Form and check-digit validity of every registry tax ID."""
    return audit.cnpj_checks(TableFolder(spark, folder).operator_registry())


def cnpj_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tax IDs whose expense lines carry several names, with the canonical one."""
    return audit.cnpj_name_variants(_flow(spark, folder).identified_lines)



# Archives and listings --------------------------------------------------------


def archive_member_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive member with status, encoding, separator, header and line count."""
    inventory = archive_source.member_inventory(TableFolder(spark, folder).ledger_archives())
    return inventory.drop("error")


def ingest_ledger_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All quarterly ZIP archives extracted into the canonical expense ledger.

    The ledger table and the member report (corrupt archives, unreadable
    members) are written under a fresh run folder; the ledger is returned.
    """
    run = new_run_folder(spark, "archive-ingest")
    extracted, _ = publish.ingest_archives(spark, TableFolder(spark, folder).ledger_archives(), run)
    return extracted


def load_new_archives(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fetched archives added to the star schema; returns their valid entries.

    With the same ``output`` folder, a rerun replaces the rows of the same archives.
    """
    output, work = output or new_run_folder(spark, "archive-star"), new_run_folder(spark, "landed-entries")
    flow = ExpenseFlow.from_folder(spark, folder, work)
    return load_archives(spark, TableFolder(spark, folder).ledger_archives(), flow, output)


def combined_expense_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The landed-lines ledger and the archive ledger appended into one table."""
    tables = TableFolder(spark, folder)
    landed = ledger.expense_ledger(tables.ledger_lines())
    extracted = archive_source.archive_expense_ledger(tables.ledger_archives()).drop("archive_id")
    return _written(ledger.union_ledgers(landed, extracted), f"{new_run_folder(spark, 'combined-ledger')}/expense_ledger")


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and folder links of the fetched listing pages, as absolute URLs."""
    links = listings.listing_links(TableFolder(spark, folder).listing_pages())
    return links.select("page_id", "position", "href", "url", "name", "kind")


def reachable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives and folders that a crawl from the root pages can reach, and orphaned pages."""
    pages = TableFolder(spark, folder).listing_pages()
    return reachability.reachable(pages, listings.listing_links(pages, max_depth=None))


def manifest_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Listed archives with year and quarter from the file name."""
    links = listings.listing_links(TableFolder(spark, folder).listing_pages())
    return manifest.manifest_periods(links).drop("page_url")


def latest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, the latest archives under the three newest year folders."""
    links = listings.listing_links(TableFolder(spark, folder).listing_pages())
    return manifest.latest_files(links)


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest archives per site that are not yet in the landing area."""
    tables = TableFolder(spark, folder)
    run = new_run_folder(spark, "archive-manifest")
    return publish.publish_archive_manifest(
        spark, tables.listing_pages(), tables.landed_files(), run
    )


# Publishing -------------------------------------------------------------------


def stage_csv_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated table written as ``;`` UTF-8 text and read back unchanged."""
    path = f"{new_run_folder(spark, 'stage-handoff')}/consolidated_csv"
    delimited.write_stage_csv(_flow(spark, folder).consolidated, path, first_batch=True)
    return delimited.read_stage_csv(spark, path, CONSOLIDATED)


def load_star_schema(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publishes the fact and dimension tables; returns the fact rows.

    Both tables derive from the enriched entries, which are written once first.
    """
    run = output or new_run_folder(spark, "star-schema")
    flow = ExpenseFlow.from_folder(spark, folder, run)
    fact, _ = publish.publish_star_schema(spark, flow.enriched_ordered, run)
    return fact


def format_report_ptbr(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows rendered for Brazilian display: ``1.234,50`` and ``dd/MM/yyyy``."""
    fact = _flow(spark, folder).fact
    return fact.select(
        "cnpj",
        format_dmy_date(F.col("data_referencia")).alias("data_text"),
        format_brl_money(F.col("valor_despesa")).alias("valor_text"),
    )


def expense_end_to_end(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Runs the whole expense flow, publishing every table; returns the audit counts."""
    tables = TableFolder(spark, folder)
    run = publish.run_expense_pipeline(
        spark,
        tables.ledger_lines(),
        tables.operator_registry(),
        output or new_run_folder(spark, "expense-pipeline"),
    )
    return spark.read.parquet(f"{run.folder}/audit_counts")


# DuckDB SQL stating what the composed jobs return.

FORMAT_REPORT_PTBR_SQL = EXPENSE_FLOW_SQL + """
SELECT cnpj, coalesce(strftime(data_referencia, '%d/%m/%Y'), '-') AS data_text,
       coalesce(translate(format('{:,.2f}', valor_despesa), ',.', '.,'), '0,00') AS valor_text
FROM fact
"""

STAGE_CSV_HANDOFF_SQL = CONSOLIDATED_SQL

LOAD_STAR_SCHEMA_SQL = FACT_SQL
