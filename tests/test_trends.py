"""Levels and quantiles of made-up expenses against plain Python versions."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from balancete.operators.trends import expense_level_shifts, quantiles_of_spans, quarter_sketches

QUARTERS = "cnpj string, ano int, trimestre int, total decimal(25,2), entries long"


def test_the_best_cut_of_each_operator(spark):
    chance = random.Random(3)
    series = {f"c{n}": [Decimal(chance.randrange(1, 10**chance.randrange(3, 22))) / 100 for _ in range(n)] for n in range(2, 16)}
    series |= {"same": [Decimal(7)] * 6, "step": [Decimal(1)] * 3 + [Decimal(9)] * 5, "tie": [Decimal(x) for x in (1, 1, 2, 2, 1, 1)]}
    rows = [(c, 2020 + i // 4, i % 4 + 1, total, 1) for c, totals in series.items() for i, total in enumerate(totals)]
    rows += [("step", 0, 1, Decimal(99), 1), ("step", 2020, 0, Decimal(99), 1)]  # without a quarter
    chance.shuffle(rows)
    found = {r.CNPJ: r for r in expense_level_shifts(spark.createDataFrame(rows, QUARTERS)).collect()}
    assert found.keys() == {c for c, totals in series.items() if len(totals) >= 4}
    for cnpj, row in found.items():
        totals = [Fraction(x) for x in series[cnpj]]

        def squares(part):
            mean = sum(part) / len(part)
            return sum((x - mean) ** 2 for x in part)

        left, cut = min((squares(totals[:k]) + squares(totals[k:]), k) for k in range(2, len(totals) - 1))
        assert (row.Ano, row.Trimestre) == (2020 + cut // 4, cut % 4 + 1)
        assert row.media_antes == float(sum(totals[:cut]) / cut)
        assert row.clareza == (float(1 - left / squares(totals)) if squares(totals) else 0)
    assert found["step"].clareza == 1 and found["same"].clareza == 0


def test_quantiles_of_every_span_within_one_percent_of_rank(spark):
    chance = random.Random(4)
    sizes = {(2023, 4): 1, (2024, 1): 3, (2024, 2): 40_000, (2025, 1): 2_000, (0, 1): 5, (2024, 0): 5}
    entries = {q: [Decimal(int(10 ** chance.uniform(0, 9))) / 100 for _ in range(n)] for q, n in sizes.items()}
    rows = [(*q, amount) for q, amounts in entries.items() for amount in amounts]
    table = spark.createDataFrame(rows, "Ano int, Trimestre int, ValorDespesas decimal(15,2)").repartition(6)
    found = quantiles_of_spans(quarter_sketches(table)).collect()
    assert len(found) == 10
    for row in found:
        span = (row.ano_inicial, row.trimestre_inicial), (row.ano_final, row.trimestre_final)
        inside = [float(x) for q, amounts in entries.items() if span[0] <= q <= span[1] and q[0] and q[1] for x in amounts]
        assert row.entries == len(inside)
        for p, estimate in ((0.5, row.mediana), (0.95, row.p95)):
            assert sum(x < estimate for x in inside) <= (p + 0.01) * len(inside)
            assert sum(x <= estimate for x in inside) >= (p - 0.01) * len(inside)
