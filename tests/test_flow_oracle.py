"""The expense flow and its reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from balancete import jobs
from balancete.operators import reports
from balancete.operators.enrich import UNKNOWN_ATTRIBUTE
from balancete.plans import expense_flow
from tests.conftest import table_folders
from tests.oracle import assert_same_rows

CASES = [
    ("consolidate_expenses", expense_flow.CONSOLIDATED_SQL, False),
    ("validate_expenses", expense_flow.VALIDATED_SQL, False),
    ("enrich_valid_expenses", expense_flow.ENRICHED_SQL, False),
    ("operator_dimension", expense_flow.DIMENSION_SQL, False),
    ("star_join", expense_flow.STAR_SQL, False),
    ("summarize_expenses", reports.SUMMARY_BY_NAME_AND_STATE_SQL, True),
    ("operator_quarter_totals", reports.OPERATOR_QUARTER_TOTALS_SQL, False),
    ("market_quarter_mean", reports.MARKET_QUARTER_MEAN_SQL, False),
    ("market_comparison", reports.MARKET_COMPARISON_SQL, False),
    ("above_market_operators", reports.ABOVE_MARKET_OPERATORS_SQL, False),
    ("above_market_top_names", reports.ABOVE_MARKET_TOP_NAMES_SQL, True),
    ("global_kpis", reports.GLOBAL_KPIS_SQL, False),
    ("period_endpoints", reports.PERIOD_ENDPOINTS_SQL, False),
    ("top_growth", reports.TOP_GROWTH_SQL, True),
    ("top_states", reports.TOP_STATES_SQL, True),
    ("top_operators", reports.TOP_OPERATORS_SQL, True),
    ("state_distribution", reports.STATE_DISTRIBUTION_SQL, True),
    ("quarterly_state_totals", reports.QUARTERLY_STATE_TOTALS_SQL, False),
    ("modality_quarter_totals", reports.MODALITY_QUARTER_TOTALS_SQL, False),
    ("rejected_by_operator", reports.REJECTED_BY_OPERATOR_SQL, False),
    ("rejection_reason_counts", reports.REJECTION_REASON_COUNTS_SQL, False),
]


@pytest.fixture(scope="module")
def folders(data_dir):
    return table_folders(data_dir, ("sf0.001", "odd"))


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folders, name, sql, ordered):
    for folder in folders:
        df = getattr(jobs, name)(spark, folder)
        assert_same_rows(df, folder, sql, ordered=ordered)


def test_approximate_reports_stay_within_their_error(spark, folders):
    for folder in folders:
        exact = {r.razao_social: float(r.total) for r in jobs.top_operators(spark, folder).collect()}
        for row in jobs.approx_top_operators(spark, folder).collect():
            assert row.total_estimate == pytest.approx(exact[row.razao_social], rel=0.01)
        states = jobs.star_join(spark, folder).groupBy("uf").agg(F.count_distinct("cnpj").alias("n"))
        operators = {r.uf: r.n for r in states.collect() if r.uf not in (None, UNKNOWN_ATTRIBUTE)}
        estimates = {r.uf: r.operators_estimate for r in jobs.approx_state_operator_counts(spark, folder).collect()}
        assert estimates == pytest.approx(operators, rel=0.05)


def test_combined_ledger_holds_both_sources(spark, folders):
    for folder in folders:
        landed = jobs.expense_ledger_lines(spark, folder)
        extracted = jobs.ingest_ledger_archives(spark, folder).select(*landed.columns)
        combined = jobs.combined_expense_ledger(spark, folder)
        assert combined.count() == landed.count() + extracted.count()
        assert combined.exceptAll(landed).exceptAll(extracted).isEmpty()
