"""Reports on a small made-up ledger, against values computed by hand.

Four operators over three quarters of 2025 (amounts in reais):

    CNPJ            name  state          Q1        Q2   Q3
    11222333000181  ALFA  SP             100, 300       600
    01234567000195  BETA  RJ             50        500  25
    11444777000161  BETA  SP                            800
    12345678000195  GAMA  (no state)               100  175
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from balancete.operators import reports, star
from balancete.plans.expense_flow import ExpenseFlow
from balancete.schemas import LEDGER_LINES, OPERATOR_REGISTRY

D = Decimal

OPERATORS = [
    ("100001", "11222333000181", "ALFA", "SP"),
    ("100002", "01234567000195", "BETA", "RJ"),
    ("100003", "11444777000161", "BETA", "SP"),
    ("100004", "12345678000195", "GAMA", None),
]
ENTRIES = [
    ("100001", 1, "100,00"), ("100001", 1, "300,00"), ("100001", 3, "600,00"),
    ("100002", 1, "50,00"), ("100002", 2, "500,00"), ("100002", 3, "25,00"),
    ("100003", 3, "800,00"),
    ("100004", 2, "100,00"), ("100004", 3, "175,00"),
]


@pytest.fixture(scope="module")
def flow(spark):
    registry = spark.createDataFrame(
        [(reg, cnpj, name, None, "Medicina de Grupo", None, uf, None, dt.datetime(2025, 10, 1)) for reg, cnpj, name, uf in OPERATORS],
        OPERATOR_REGISTRY,
    )
    lines = [
        (f"{q}T2025.zip", f"{q}T2025.csv", i, None, reg, "411", "EVENTOS", None, amount, dt.datetime(2025, 6, 1) + dt.timedelta(hours=i))
        for i, (reg, q, amount) in enumerate(ENTRIES, start=1)
    ]
    # a non-expense line and a zero amount, both left out
    lines += [("1T2025.zip", "1T2025.csv", 98, None, "100001", "311", "RECEITA", None, "999,00", dt.datetime(2025, 6, 2)),
              ("1T2025.zip", "1T2025.csv", 99, None, "100001", "411", "ZERO", None, "0,00", dt.datetime(2025, 6, 2))]
    ledger = spark.createDataFrame(lines, LEDGER_LINES)
    return ExpenseFlow(ledger, registry)


@pytest.fixture(scope="module")
def quarters(flow):
    return star.operator_quarters(flow.enriched_ordered)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_summary(flow):
    assert rows(reports.summarize_by_name_and_state(flow.enriched)) == [
        ("ALFA", "SP", D("1000.00"), D("333.33"), 251.66, 3),
        ("BETA", "SP", D("800.00"), D("800.00"), 0.0, 1),
        ("BETA", "RJ", D("575.00"), D("191.67"), 267.32, 3),
        ("GAMA", "Não Informado", D("275.00"), D("137.50"), 53.03, 2),
    ]


def test_market_mean_and_kpis(quarters):
    means = sorted((str(r.data_referencia), r.media_mercado) for r in reports.market_quarter_mean(quarters).collect())
    assert means == [("2025-01-01", 150.0), ("2025-04-01", 300.0), ("2025-07-01", 400.0)]
    kpis = reports.global_kpis(quarters).first()
    assert kpis.total_geral == D("2650.00") and round(kpis.media_lancamento, 2) == 294.44


def test_growth_and_states(quarters):
    growth = rows(reports.top_growth(reports.period_endpoints(quarters)))
    assert growth == [(1, "ALFA", D("400.00"), D("600.00"), D("50.00")), (2, "BETA", D("50.00"), D("25.00"), D("-50.00"))]
    states = [(r.uf, r.total_despesas_estado, round(r.media_por_lancamento, 2), r.qtd_operadoras) for r in reports.top_states(quarters).collect()]
    assert states == [("SP", D("1800.00"), 450.0, 2), ("RJ", D("575.00"), 191.67, 1)]
    assert rows(reports.state_distribution(quarters)) == [("SP", D("1800.00")), ("RJ", D("575.00"))]
    estimates = [(r.razao_social, round(r.total_estimate, 2)) for r in reports.approx_top_operators(quarters).collect()]
    assert estimates == [("BETA", 1375.0), ("ALFA", 1000.0), ("GAMA", 275.0)]
    assert rows(reports.top_operators(quarters)) == [("BETA", D("1375.00")), ("ALFA", D("1000.00")), ("GAMA", D("275.00"))]


def test_above_market(quarters):
    totals = reports.operator_quarter_totals(quarters)
    comparison = reports.market_comparison(totals, reports.market_quarter_mean(quarters))
    assert rows(reports.above_market_operators(comparison)) == [("11222333000181", "ALFA", 2)]
    assert rows(reports.above_market_top_names(comparison)) == [("ALFA", 2), ("BETA", 2)]
