"""Outputs of the jobs, settled ledgers and empty inputs, on rows that the test makes up."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from balancete import jobs
from balancete.operators.audit import duplicate_lines
from balancete.operators.settlement import settle_ledger
from balancete.plans.publish import run_expense_pipeline
from balancete.schemas import LEDGER_LINES, OPERATOR_REGISTRY
from balancete.plans import sizing
from balancete.streaming.ledger_stream import LedgerStreamJob

DAY = datetime(2025, 6, 1)


def line(number, account, amount, member="1T2025.csv", landed=DAY, operator="400001"):
    return ("a.zip", member, number, "2025-01-01", operator, account, "x", "0,00", amount, landed)


@pytest.fixture
def folder(spark, tmp_path):
    def build(lines):
        registry = [("400001", "11222333000181", "OPERADORA UM", None, "Cooperativa", "Natal", "RN", "2000-01-01", DAY)]
        spark.createDataFrame(lines, LEDGER_LINES).write.parquet(f"{tmp_path}/in/ledger_lines.parquet")
        spark.createDataFrame(registry, OPERATOR_REGISTRY).write.parquet(f"{tmp_path}/in/operator_registry.parquet")
        return f"{tmp_path}/in"

    return build


def test_restated_and_repeated_lines(spark, folder):
    later = datetime(2025, 8, 1)
    data = folder([line(1, "41", "10,00"), line(1, "41", "10,00"), line(2, "41", "5,00"), line(2, "41", "7,00", landed=later)])
    row = jobs.restatement_impact(spark, data).first()
    assert tuple(row)[3:] == (Decimal("32.00"), Decimal("17.00"), 4, 2, Decimal("-15.00"))
    assert jobs.settle_ledger(spark, data).count() == 2


def test_jobs_replace_their_outputs(spark, folder, tmp_path):
    data, out = folder([line(1, "41", "10,00"), line(2, "41", "-5,00"), line(3, "31", "7,00")]), str(tmp_path / "out")
    for _ in range(2):
        assert jobs.expense_ledger_lines(spark, data, out).count() == 2
        assert jobs.consolidate_expenses(spark, data, out).count() == 2
        assert jobs.validate_expenses(spark, data, out).count() == 2
        assert jobs.enrich_valid_expenses(spark, data, out).count() == 1
        assert jobs.summarize_expenses(spark, data, out).count() == 1
        assert jobs.statistics_document(spark, data, out).count() == 1
    counts = {name: spark.read.parquet(f"{out}/{name}").count() for name in ("valid", "rejected", "enriched", "summary")}
    assert counts == {"valid": 1, "rejected": 1, "enriched": 1, "summary": 1}
    assert "motivo_rejeicao" not in spark.read.parquet(f"{out}/valid").columns
    assert len(list((tmp_path / "out/summary_csv_gz").glob("*.csv.gz"))) == 1
    [document] = (tmp_path / "out/statistics_json").glob("*.json")
    assert len(json.loads(document.read_text())) == 4


def test_a_run_without_valid_entries(spark, folder, tmp_path):
    data = folder([line(1, "41", "-10,00")])
    tables = spark.read.parquet(f"{data}/ledger_lines.parquet"), spark.read.parquet(f"{data}/operator_registry.parquet")
    counts = run_expense_pipeline(spark, *tables, str(tmp_path / "run")).counts
    assert (counts["rejected"], counts["valid"], counts["fact_rows"], counts["dimension_rows"]) == (1, 0, 0, 0)


def test_micro_batches_without_entries(spark, folder, tmp_path):
    data = folder([line(1, "31", "1,00")])
    registry = spark.read.parquet(f"{data}/operator_registry.parquet")
    job = LedgerStreamJob(spark, registry, str(tmp_path / "stream"))
    batches = [[line(1, "31", "1,00")], [line(2, "41", "-1,00")], [line(3, "41", "2,00")]]
    for number, rows in enumerate(batches):
        job.process_batch(spark.createDataFrame(rows, LEDGER_LINES), number)
        assert job.enriched().count() == (number == 2) and job.quarantine().count() == (number > 0)
    assert [r.total for r in job.operator_period_totals().collect()] == [Decimal("2.00")]


def test_lines_without_a_landing_time_are_settled(spark):
    lines = [line(1, "41", "10,00", landed=None), line(2, "41", "5,00", landed=None), line(2, "41", "7,00")]
    settled = settle_ledger(spark.createDataFrame(lines, LEDGER_LINES)).collect()
    assert {r.line_no: (r.vl_saldo_final, r.loaded_at) for r in settled} == {1: ("10,00", None), 2: ("7,00", DAY)}


@pytest.mark.parametrize("grouped", [duplicate_lines, settle_ledger])
def test_lines_are_dealt_to_tasks_before_they_are_grouped(spark, grouped):
    lines = spark.createDataFrame([line(1, "411", "1,00"), line(1, "411", "1,00"), line(2, "411", "1,00")], LEDGER_LINES)
    plan = grouped(lines)._jdf.queryExecution().executedPlan().toString()  # the last step first
    assert plan.rindex("Aggregate") < plan.index("Exchange")
    assert grouped(lines).count() == (1 if grouped is duplicate_lines else 2)


def test_dealt_parts_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(sizing, "DEALT_ROWS", 10)
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows in (1, 20 * least):
        assert sizing.dealt(spark.range(rows), "id").rdd.getNumPartitions() == max(least, rows // 10)
