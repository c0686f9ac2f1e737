"""Plan shapes: pushed filters, pruned scans, native expressions, top-k operators."""

from __future__ import annotations

import contextlib
import io

import pytest

from balancete import jobs
from balancete.plans.expense_flow import ExpenseFlow
from tests.conftest import table_folders


@pytest.fixture(scope="module")
def folder(data_dir):
    return table_folders(data_dir, ("sf0.001",))[0]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flow_is_native_and_pushes_account_filter(spark, folder):
    plan = _plan(ExpenseFlow.from_folder(spark, folder).enriched)
    assert "StringStartsWith(cd_conta_contabil,4)" in plan
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_reports_plan_as_take_ordered(spark, folder):
    for job in (jobs.top_operators, jobs.top_states, jobs.above_market_top_names):
        assert "TakeOrderedAndProject" in _plan(job(spark, folder))


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(jobs.amount_parse_failures(spark, folder))
    assert "vl_saldo_inicial" not in plan
    assert "descricao" not in plan


def test_archive_chunks_are_spread_before_parsing(spark, folder):
    from balancete.sources.archives import archive_expense_ledger
    from balancete.sources.tables import TableFolder

    plan = _plan(archive_expense_ledger(TableFolder(spark, folder).ledger_archives()))
    assert plan.count("MapInPandas") == 2
    assert "Exchange hashpartitioning(archive_id" in plan


def test_large_registries_are_joined_by_shuffle(spark, folder):
    """Beyond the broadcast bound the flow gives the same rows without broadcasting the registry."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    broadcast, shuffled = (ExpenseFlow.from_folder(spark, folder) for _ in range(2))
    shuffled.registry_rows = 10**9
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        assert "BroadcastHashJoin" not in _plan(shuffled.enriched)
        assert shuffled.enriched.exceptAll(broadcast.enriched).isEmpty()
        assert shuffled.enriched.count() == broadcast.enriched.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_reports_write_one_row_for_each_operator_quarter(spark, folder):
    """Reports and lookups leave no copy of the entries behind."""
    flow = ExpenseFlow.from_folder(spark, folder)
    quarters = flow.enriched.select("CNPJ", "Ano", "Trimestre").distinct().count()
    assert quarters < flow.enriched.count()
    for job in (jobs.top_states, jobs.period_endpoints, jobs.operator_listing, jobs.operator_quarter_gaps):
        [written] = {file.rsplit("/", 1)[0] for file in job(spark, folder).inputFiles()}
        assert spark.read.parquet(written).count() == quarters
