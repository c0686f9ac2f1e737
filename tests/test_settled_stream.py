"""The settled stream in awkward orders, on rows that the test makes up."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq

from balancete.schemas import LEDGER_LINES, OPERATOR_REGISTRY
from balancete.streaming.settled_stream import SETTLED_TOTALS_SQL, SettledTotalsJob
from tests.oracle import TABLES, assert_same_rows
from tests.test_archive_load import operator
from tests.test_settlement import DAY, line


def test_totals_follow_restated_lines_in_any_order_and_after_a_replay(spark, tmp_path):
    chance = random.Random(1)
    registry = [
        operator("400001", "11222333000181", "UM"), operator("400002", "11222333000181", " "), operator("400003", "11222333000181", None),
        operator("400001", "11444777000161", "DOIS", DAY + timedelta(1)), operator("400004", "123", "X"),
    ]
    lines = []
    for number in range(60):
        for version in range(chance.randrange(1, 4)):
            landed = DAY + timedelta(days=version, seconds=number)
            account, amount = chance.choice(["41", "41", "42", "31", None]), chance.choice(["1,00", "2,50", "-3,00", "0,00", None, "x"])
            made = line(number, account, amount, chance.choice(["1T2025.csv", "x.csv"]), landed, chance.choice([f"40000{n}" for n in (1, 2, 3, 4, 5)] + [None]))
            lines += [made] * chance.randrange(1, 3)
    for table in TABLES:
        rows, schema = {"ledger_lines": (lines, LEDGER_LINES), "operator_registry": (registry, OPERATOR_REGISTRY)}.get(table, ([(1,)], "a int"))
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), tmp_path / f"{table}.parquet")
    job = SettledTotalsJob(spark, spark.createDataFrame(registry, OPERATOR_REGISTRY), str(tmp_path / "out"))
    chance.shuffle(lines)
    for batch_id in (0, 1, 1, 2):  # the second batch is processed twice, as after a stop
        job.process_batch(spark.createDataFrame(lines[batch_id::3], LEDGER_LINES), batch_id)
    assert assert_same_rows(job.totals(), str(tmp_path), SETTLED_TOTALS_SQL) > 2
