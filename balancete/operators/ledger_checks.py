"""Checks that the balances of a settled ledger agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_brl_amount
from balancete.functions.periods import listed_archive_quarter, listed_archive_year
from balancete.operators.ledger import expense_lines
from balancete.schemas import MONEY_TOTAL


def _sum_of(column: str):
    amount = F.coalesce(parse_brl_amount(F.col(column)), F.lit(0))
    return F.sum(amount).cast(MONEY_TOTAL)


def account_rollup_check(settled: DataFrame) -> DataFrame:
    """Each expense account that has sub-accounts in its filing, with its balance and theirs.

    A filing is one operator in one member. An account's parent is the longest
    other account of the filing that its code starts with, so missing levels are
    skipped. Accounts look for their parent by the beginnings of their code.
    """
    filing = ["archive", "member", "reg_ans"]
    # A null operator is one value of its own; joins need it to be comparable.
    accounts = expense_lines(settled).groupBy(F.struct(*filing).alias("filing"), F.col("cd_conta_contabil").alias("code")).agg(
        _sum_of("vl_saldo_final").alias("balance")
    )
    beginnings = accounts.withColumn("length", F.explode(F.sequence(F.lit(1), F.length("code") - 1))).filter("length > 0 and length < length(code)")
    beginnings = beginnings.select("filing", F.col("code").alias("child"), "balance", F.substring("code", F.lit(1), F.col("length")).alias("code"))
    found = beginnings.join(accounts.select("filing", "code"), ["filing", "code"])
    parents = found.groupBy("filing", "child", "balance").agg(F.max_by("code", F.length("code")).alias("code"))
    children = parents.groupBy("filing", "code").agg(
        F.count("*").alias("children"), F.sum("balance").cast(MONEY_TOTAL).alias("children_balance")
    )
    return accounts.join(children, ["filing", "code"]).select(
        "filing.*",
        F.col("code").alias("cd_conta_contabil"),
        "balance",
        "children",
        "children_balance",
        (F.col("balance") - F.col("children_balance")).cast(MONEY_TOTAL).alias("difference"),
    )


def opening_balance_check(settled: DataFrame) -> DataFrame:
    """Each account's opening balance in a quarter beside its closing balance of the quarter before.

    Periods come from the archive's name; lines without one are left out. Every
    line counts for its own quarter with its opening balance and for the next
    one with its closing balance, so both meet in one aggregation.
    """
    year, quarter = (period(F.col("archive")) for period in (listed_archive_year, listed_archive_quarter))
    dated = settled.withColumn("quarter", F.when(quarter.between(1, 4), year * 4 + quarter - 1)).filter("quarter is not null")
    text = F.lit(None).cast("string")
    own = F.struct(F.col("quarter"), F.lit(True).alias("own"), F.col("vl_saldo_inicial").alias("opening"), text.alias("closing"))
    following = F.struct((F.col("quarter") + 1).alias("quarter"), F.lit(False).alias("own"), text.alias("opening"), F.col("vl_saldo_final").alias("closing"))
    sides = dated.select("reg_ans", "cd_conta_contabil", F.explode(F.array(own, following)).alias("side")).select("reg_ans", "cd_conta_contabil", "side.*")
    return (
        sides.groupBy("reg_ans", "cd_conta_contabil", "quarter")
        .agg(
            F.bool_or("own").alias("present"),
            F.bool_and("own").alias("alone"),
            _sum_of("closing").alias("previous_closing"),
            _sum_of("opening").alias("opening"),
        )
        .filter("present and not alone")
        .select(
            "reg_ans",
            "cd_conta_contabil",
            F.floor(F.col("quarter") / 4).cast("int").alias("ano"),
            (F.col("quarter") % 4 + 1).cast("int").alias("trimestre"),
            "previous_closing",
            "opening",
            (F.col("opening") - F.col("previous_closing")).cast(MONEY_TOTAL).alias("difference"),
        )
    )


_SETTLED_SQL = """
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT * FROM ledger_lines)
    QUALIFY row_number() OVER (PARTITION BY archive, member, line_no ORDER BY loaded_at DESC NULLS LAST) = 1),
parsed AS (
    SELECT *,
        coalesce(TRY_CAST(replace(replace(vl_saldo_inicial, '.', ''), ',', '.') AS DECIMAL(15,2)), 0) AS opens,
        coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(15,2)), 0) AS closes
    FROM settled)
"""

ACCOUNT_ROLLUP_SQL = _SETTLED_SQL + """
, accounts AS (
    SELECT archive, member, reg_ans, cd_conta_contabil AS code, sum(closes) AS balance
    FROM parsed WHERE code LIKE '4%' GROUP BY ALL),
parents AS (
    SELECT c.*, p.code AS parent FROM accounts c JOIN accounts p
    ON c.archive = p.archive AND c.member = p.member AND c.reg_ans IS NOT DISTINCT FROM p.reg_ans
       AND starts_with(c.code, p.code) AND c.code <> p.code
    QUALIFY row_number() OVER (PARTITION BY c.archive, c.member, c.reg_ans, c.code ORDER BY length(p.code) DESC) = 1)
SELECT a.archive, a.member, a.reg_ans, a.code AS cd_conta_contabil, CAST(any_value(a.balance) AS DECIMAL(25,2)) AS balance,
       count(*) AS children, CAST(sum(p.balance) AS DECIMAL(25,2)) AS children_balance,
       CAST(any_value(a.balance) - sum(p.balance) AS DECIMAL(25,2)) AS difference
FROM accounts a JOIN parents p
ON a.archive = p.archive AND a.member = p.member AND a.reg_ans IS NOT DISTINCT FROM p.reg_ans AND a.code = p.parent
GROUP BY a.archive, a.member, a.reg_ans, a.code
"""

OPENING_BALANCE_SQL = _SETTLED_SQL + r"""
, dated AS (
    SELECT *, regexp_extract(lower(archive), '(\d)t(\d{2,4})', ['q', 'y']) AS a,
           regexp_extract(lower(archive), '(\d{4})_(\d)_trim', ['y', 'q']) AS b
    FROM parsed),
periods AS (
    SELECT reg_ans, cd_conta_contabil, opens, closes,
           TRY_CAST(CASE WHEN a.q <> '' THEN CASE WHEN length(a.y) = 4 THEN a.y ELSE '20' || a.y END ELSE b.y END AS INTEGER) AS ano,
           TRY_CAST(CASE WHEN a.q <> '' THEN a.q ELSE b.q END AS INTEGER) AS trimestre
    FROM dated),
balances AS (
    SELECT reg_ans, cd_conta_contabil, ano, trimestre, sum(opens) AS opening, sum(closes) AS closing
    FROM periods WHERE trimestre BETWEEN 1 AND 4 GROUP BY ALL)
SELECT n.reg_ans, n.cd_conta_contabil, n.ano, n.trimestre, CAST(p.closing AS DECIMAL(25,2)) AS previous_closing,
       CAST(n.opening AS DECIMAL(25,2)) AS opening, CAST(n.opening - p.closing AS DECIMAL(25,2)) AS difference
FROM balances n JOIN balances p
ON n.reg_ans IS NOT DISTINCT FROM p.reg_ans AND n.cd_conta_contabil IS NOT DISTINCT FROM p.cd_conta_contabil
   AND n.ano * 4 + n.trimestre = p.ano * 4 + p.trimestre + 1
"""
