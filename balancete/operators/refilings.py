"""How much of a new file has already landed, under whatever name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_brl_amount
from balancete.operators.ledger import expense_lines

LINE_VALUES = ("reg_ans", "cd_conta_contabil", "amount")


def landed_lines(ledger: DataFrame) -> DataFrame:
    """Expense lines that have landed, identical copies once, with their file and landing time."""
    lines = expense_lines(ledger).distinct()
    return lines.withColumn("amount", parse_brl_amount(F.col("vl_saldo_final"))).select("archive", "member", "loaded_at", *LINE_VALUES)


def refiled_members(new: DataFrame, landed: DataFrame) -> DataFrame:
    """For each new file, the landed file that has the most lines in common with it.

    Lines match on operator, account and amount, and each is used once: equal
    lines are counted per file, and two files share the smaller of their counts.
    Lines without an operator or an amount are left out. ``new`` holds lines with
    ``archive_id`` and ``arquivo_origem``.
    """

    def counted(lines: DataFrame, file: list[str], name: str) -> DataFrame:
        usable = lines.filter("reg_ans is not null and amount != 0")
        return usable.groupBy(*file, *LINE_VALUES).agg(F.count("*").alias(name))

    file = ["archive_id", "arquivo_origem"]
    mine = counted(new, file, "mine")
    common = mine.join(counted(landed, ["archive", "member"], "theirs"), list(LINE_VALUES))
    common = common.groupBy(*file, "archive", "member").agg(F.sum(F.least("mine", "theirs")).alias("common"))
    best = common.groupBy(*file).agg(F.min(F.struct((-F.col("common")).alias("less"), "archive", "member")).alias("best"))
    lines = mine.groupBy(*file).agg(F.sum("mine").alias("lines"))
    common_lines = F.coalesce(-F.col("best.less"), F.lit(0))
    return lines.join(best, file, "left").select(
        *file,
        "lines",
        F.col("best.archive").alias("landed_archive"),
        F.col("best.member").alias("landed_member"),
        common_lines.alias("common_lines"),
        (common_lines / F.col("lines")).alias("share"),
    )
