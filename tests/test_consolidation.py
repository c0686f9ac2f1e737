"""Consolidated entries of a small made-up ledger, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from balancete.operators import consolidate
from balancete.plans.expense_flow import ExpenseFlow
from balancete.schemas import LEDGER_LINES, OPERATOR_REGISTRY
from balancete.streaming.ledger_stream import LedgerStreamJob

ALFA, BETA = "11222333000181", "01234567000195"


def test_repeated_numbers_and_canonical_names(spark):
    registry = [
        ("100001", ALFA, None, 1),  # the first line's name is null, so each row of ALFA keeps its own
        ("100001", ALFA, "ALFA", 2),  # a repeated number: its lines count twice
        ("100002", ALFA, "ALFA NOVA", 1),
        ("100003", BETA, "BETA", 1),
        ("100004", BETA, "BETA 2", 1),  # has the first line of BETA
    ]
    lines = [("100001", "10,00"), ("100002", "20,00"), ("100004", "30,00"), ("100003", "40,00"), ("999999", "50,00")]
    flow = ExpenseFlow(
        spark.createDataFrame(
            [("1T2025.zip", "1T2025.csv", i, None, reg, "411", None, None, amount, dt.datetime(2025, 6, i)) for i, (reg, amount) in enumerate(lines, 1)],
            LEDGER_LINES,
        ),
        spark.createDataFrame(
            [(reg, cnpj, name, None, None, None, None, None, dt.datetime(2025, 1, day)) for reg, cnpj, name, day in registry],
            OPERATOR_REGISTRY,
        ),
    )
    found = sorted((r.CNPJ, r.RazaoSocial, r.ValorDespesas) for r in flow.consolidated.collect())
    assert found == [
        (BETA, "BETA 2", Decimal("30.00")),
        (BETA, "BETA 2", Decimal("40.00")),
        (ALFA, "ALFA", Decimal("10.00")),
        (ALFA, "ALFA NOVA", Decimal("20.00")),
        (ALFA, "N/A", Decimal("10.00")),
        ("N/A", "N/A", Decimal("50.00")),
    ]


def test_micro_batches_name_only_operators_without_a_name(spark, tmp_path, monkeypatch):
    registry = spark.createDataFrame(
        [
            (reg, cnpj, name, None, None, None, None, None, dt.datetime(2025, 1, 1))
            for reg, cnpj, name in [("1", ALFA, "ALFA"), ("2", ALFA, "ALFA NOVA"), ("3", BETA, " "), ("4", None, "NO ID")]
        ],
        OPERATOR_REGISTRY,
    )
    looked_up = []
    names_from_first_lines = consolidate.names_from_first_lines

    def recorded(lines, operators, rows):
        looked_up.append({row.cnpj for row in operators.collect()} - {None})
        return names_from_first_lines(lines, operators, rows)

    job = LedgerStreamJob(spark, registry, str(tmp_path))
    monkeypatch.setattr(consolidate, "names_from_first_lines", recorded)
    batches = [[("2", "10,00"), ("9", "1,00")], [("1", "20,00"), ("3", "5,00"), ("1", "-1,00"), ("1", "0,00")]]
    for batch_id in (0, 1, 1):  # the last batch is replayed
        lines = [
            ("1T2025.zip", "1T2025.csv", i, None, reg, "411", None, None, amount, dt.datetime(2025, 6, 1 + batch_id))
            for i, (reg, amount) in enumerate(batches[batch_id])
        ]
        job.process_batch(spark.createDataFrame(lines, LEDGER_LINES), batch_id)
    assert looked_up == [{ALFA, BETA}, {BETA}, {BETA}]
    assert {(r.RazaoSocial, r.ValorDespesas) for r in job.enriched().collect()} == {("ALFA NOVA", 10), ("ALFA NOVA", 20)}
    assert {(r.motivo_rejeicao, r.entries, r.amount) for r in job.rejection_counts().collect()} == {
        (None, 2, Decimal("30.00")),
        ("CNPJ Inválido", 1, Decimal("1.00")),
        ("Valor Zerado ou Negativo", 1, Decimal("-1.00")),
        ("Razão Social Vazia", 1, Decimal("5.00")),
    }
