"""Properties: partitioning never changes results; numbering is gapless and ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from balancete.operators.ordering import number_rows
from balancete.plans.expense_flow import ExpenseFlow
from balancete.sources.tables import TableFolder
from tests.conftest import table_folders
from tests.oracle import _key


@pytest.fixture(scope="module")
def folder(data_dir):
    return table_folders(data_dir, ("odd",))[0] if table_folders(data_dir, ("odd",)) else table_folders(data_dir, ("sf0.001",))[0]


def test_numbering_across_partitions(spark):
    # values with many ties, spread over many partitions
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 37).alias("a"), (F.col("id") % 5).alias("b"), F.col("id")
    )
    numbered = number_rows(df.repartition(11), [F.desc("a"), F.asc("b")]).collect()
    positions = sorted(r.position for r in numbered)
    assert positions == list(range(1, 5001))
    by_position = [(r.a, r.b) for r in sorted(numbered, key=lambda r: r.position)]
    assert by_position == sorted(by_position, key=lambda t: (-t[0], t[1]))


@pytest.mark.parametrize("partitions", [1, 7, 29])
def test_repartitioned_input_gives_the_same_entries(spark, folder, partitions):
    tables = TableFolder(spark, folder)
    base = ExpenseFlow(tables.ledger_lines(), tables.operator_registry())
    moved = ExpenseFlow(tables.ledger_lines().repartition(partitions), tables.operator_registry().repartition(3))
    for name in ("validated", "enriched", "dimension"):
        got = sorted((tuple(r) for r in getattr(moved, name).collect()), key=_key)
        want = sorted((tuple(r) for r in getattr(base, name).collect()), key=_key)
        assert got == want, name
