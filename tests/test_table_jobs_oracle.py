"""Column jobs, audits, lookups and publishing jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from balancete import jobs
from balancete.operators import (
    audit,
    enrich,
    ledger,
    ledger_checks,
    lookups,
    registry_history,
    repairs,
    settlement,
    trends,
)
from balancete.streaming import jobs as streaming_jobs
from balancete.streaming import ledger_stream
from balancete.plans import expense_flow
from balancete.operators import reports
from tests.conftest import table_folders
from tests.oracle import assert_same_rows

CASES = [
    ("parse_brl_amounts", jobs.parse_brl_amounts, ledger.PARSED_AMOUNTS_SQL, False),
    ("coerce_amounts", jobs.coerce_amounts, ledger.COERCED_AMOUNTS_SQL, False),
    ("lineage_period", jobs.lineage_period, ledger.MEMBER_PERIODS_SQL, False),
    ("quarter_start_date", jobs.quarter_start_date, ledger.MEMBER_QUARTER_DATES_SQL, False),
    ("account_group_totals", jobs.account_group_totals, ledger.ACCOUNT_GROUP_TOTALS_SQL, False),
    ("expense_ledger_lines", jobs.expense_ledger_lines, ledger.EXPENSE_LEDGER_SQL, False),
    ("duplicate_ledger_lines", jobs.duplicate_ledger_lines, audit.DUPLICATE_LINES_SQL, False),
    ("restated_ledger_lines", jobs.restated_ledger_lines, audit.RESTATED_LINES_SQL, False),
    ("amount_parse_failures", jobs.amount_parse_failures, audit.AMOUNT_PARSE_FAILURES_SQL, False),
    ("unmatched_operator_lines", jobs.unmatched_operator_lines, audit.UNMATCHED_OPERATOR_LINES_SQL, False),
    ("late_landing_lines", jobs.late_landing_lines, audit.LATE_LANDING_LINES_SQL, False),
    ("registry_snapshot_changes", jobs.registry_snapshot_changes, audit.REGISTRY_SNAPSHOT_CHANGES_SQL, False),
    ("registry_key_conflicts", jobs.registry_key_conflicts, audit.REGISTRY_KEY_CONFLICTS_SQL, False),
    ("validate_cnpj", jobs.validate_cnpj, audit.CNPJ_CHECKS_SQL, False),
    ("cnpj_name_variants", jobs.cnpj_name_variants, audit.CNPJ_NAME_VARIANTS_SQL, False),
    ("registry_by_cnpj", jobs.registry_by_cnpj, enrich.REGISTRY_BY_CNPJ_SQL, False),
    ("settle_ledger", jobs.settle_ledger, settlement.SETTLED_LEDGER_SQL, False),
    ("operator_quarter_gaps", jobs.operator_quarter_gaps, settlement.OPERATOR_QUARTER_GAPS_SQL, False),
    ("registry_as_of_expenses", jobs.registry_as_of_expenses, registry_history.REGISTRY_AS_OF_SQL, False),
    ("account_rollup_check", jobs.account_rollup_check, ledger_checks.ACCOUNT_ROLLUP_SQL, False),
    ("opening_balance_check", jobs.opening_balance_check, ledger_checks.OPENING_BALANCE_SQL, False),
    ("expense_volatility", jobs.expense_volatility, trends.EXPENSE_VOLATILITY_SQL, False),
    ("recover_filing_periods", jobs.recover_filing_periods, repairs.RECOVERED_PERIODS_SQL, False),
    ("repair_quarantine", jobs.repair_quarantine, repairs.REPAIRED_ENTRIES_SQL, False),
    ("search_operators", jobs.search_operators, lookups.SEARCH_SAUDE_SQL, False),
    ("operator_listing", jobs.operator_listing, lookups.FIRST_PAGE_SQL, True),
    ("lookup_operator", jobs.lookup_operator, lookups.LOOKUP_FIRST_CNPJ_SQL, False),
    ("operator_history", jobs.operator_history, lookups.HISTORY_FIRST_CNPJ_SQL, True),
    ("format_report_ptbr", jobs.format_report_ptbr, jobs.FORMAT_REPORT_PTBR_SQL, False),
    ("stage_csv_handoff", jobs.stage_csv_handoff, jobs.STAGE_CSV_HANDOFF_SQL, False),
    ("load_star_schema", jobs.load_star_schema, jobs.LOAD_STAR_SCHEMA_SQL, False),
    ("incremental_ledger_ingest", streaming_jobs.incremental_ledger_ingest, expense_flow.ENRICHED_SQL, False),
    (
        "streaming_operator_quarter_totals",
        streaming_jobs.streaming_operator_quarter_totals,
        ledger_stream.ENRICHED_PERIOD_TOTALS_SQL,
        False,
    ),
    ("streaming_rejection_counts", streaming_jobs.streaming_rejection_counts, reports.REJECTION_REASON_COUNTS_SQL, False),
]


@pytest.fixture(scope="module")
def folders(data_dir):
    return table_folders(data_dir, ("sf0.001", "odd"))


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folders, name, job, sql, ordered):
    for folder in folders:
        assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)
