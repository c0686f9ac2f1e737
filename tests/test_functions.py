"""Column functions on small made-up rows, including the awkward cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balancete.functions import (
    cnpj_is_valid,
    coerce_amount,
    contains_like,
    divide_round_half_up,
    format_brl_money,
    format_dmy_date,
    is_blank_name,
    lineage_quarter,
    lineage_year,
    listed_archive_quarter,
    listed_archive_year,
    parse_brl_amount,
    quarter_start_date,
)
from balancete.operators.validate import REASON_AMOUNT, REASON_CNPJ, REASON_NAME, rejection_reason
from balancete.functions.cnpj import cnpj_digits, cnpj_digits_valid


def _one(spark, column, rows, schema="v string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_parse_brl_amount(spark):
    cases = {
        "1.000,00": Decimal("1000.00"),
        "50,55": Decimal("50.55"),
        "0,00": Decimal("0.00"),
        "": Decimal("0.00"),
        None: None,
        "-1.234,56": Decimal("-1234.56"),
        "1000.50": Decimal("100050.00"),
        "1e3": Decimal("1000.00"),
        "1,005": Decimal("1.01"),
        "R$ 1,00": Decimal("0.00"),
        "(1,00)": Decimal("0.00"),
        "1,2,3": Decimal("0.00"),
        "n/d": Decimal("0.00"),
        "-": Decimal("0.00"),
        " 12,5 ": Decimal("12.50"),
        "99999999999999,00": Decimal("0.00"),
    }
    got = _one(spark, parse_brl_amount(F.col("v")), [(k,) for k in cases])
    assert got == list(cases.values())


def test_coerce_amount(spark):
    cases = {"1.234,56": Decimal("0"), "1234.50": Decimal("1234.50"), "1e3": Decimal("1000.00"), None: Decimal("0"), "x": Decimal("0")}
    assert _one(spark, coerce_amount(F.col("v")), [(k,) for k in cases]) == list(cases.values())


def test_cnpj_validity(spark):
    valid = ["11222333000181", "11.222.333/0001-81", "01234567000195"]
    invalid = ["11222333000182", "1234567000195", "00000000000000", "11111111111111", "N/A", "", None]
    got = _one(spark, cnpj_is_valid(F.col("v")), [(v,) for v in valid + invalid])
    assert got == [True] * len(valid) + [False] * len(invalid)


def _python_cnpj_valid(text):
    if text is None:
        return False
    d = [int(c) for c in text if "0" <= c <= "9"]
    if len(d) != 14 or len(set(d)) == 1:
        return False

    def check(ds, weights):
        r = sum(a * b for a, b in zip(ds, weights)) % 11
        return 0 if r < 2 else 11 - r

    w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    return d[12] == check(d[:12], w1) and d[13] == check(d[:13], [6] + w1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789./-", min_size=0, max_size=18), min_size=1, max_size=30))
def test_cnpj_matches_brute_force(spark, texts):
    got = _one(spark, cnpj_is_valid(F.col("v")), [(t,) for t in texts])
    assert got == [_python_cnpj_valid(t) for t in texts]


def test_lineage_and_listed_periods(spark):
    names = ["1T2025.zip", "2t2025.zip", "3T24.zip", "2008_1_trimestre.zip", "3t_24.zip", "5T2025.zip"]
    rows = spark.createDataFrame([(n,) for n in names], "v string").select(
        listed_archive_year(F.col("v")), listed_archive_quarter(F.col("v")),
        lineage_year(F.col("v")), lineage_quarter(F.col("v")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (2025, 1, 2025, 1),
        (2025, 2, 2025, 0),
        (2024, 3, 0, 3),
        (2008, 1, 2008, 0),
        (None, None, 0, 0),
        (2025, 5, 2025, 5),
    ]


def test_quarter_start_date(spark):
    rows = [(2025, 1), (2025, 2), (2025, 3), (2025, 4), (2025, 5), (2025, 0)]
    got = spark.createDataFrame(rows, "y int, q int").select(
        quarter_start_date(F.col("y"), F.col("q"))
    ).collect()
    assert [r[0] for r in got] == [
        dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 7, 1), dt.date(2025, 10, 1),
        dt.date(2025, 1, 1), dt.date(2025, 1, 1),
    ]
    year_zero = spark.createDataFrame([(0, 3)], "y int, q int").select(
        quarter_start_date(F.col("y"), F.col("q")).cast("string")
    ).first()[0]
    assert year_zero == "0000-07-01"


def test_rejection_reasons_in_priority_order(spark):
    # made-up entries: tax ID validity, amount and name decide the first failing rule
    rows = [
        (False, Decimal("-1"), None, REASON_CNPJ),
        (True, Decimal("-1"), None, REASON_AMOUNT),
        (True, Decimal("0"), None, REASON_AMOUNT),
        (True, None, None, REASON_AMOUNT),
        (True, Decimal("1"), None, REASON_NAME),
        (True, Decimal("1"), "\t", REASON_NAME),
        (True, Decimal("1"), "   ", REASON_NAME),
        (True, Decimal("1"), "N/A", REASON_NAME),
        (True, Decimal("1"), "n/a", None),
        (True, Decimal("1"), "ALFA", None),
    ]
    df = spark.createDataFrame(rows, "ok boolean, amount decimal(15,2), name string, want string")
    got = df.select(rejection_reason(F.col("ok"), F.col("amount"), F.col("name")), "want").collect()
    assert all(r[0] == r[1] for r in got), got


def test_blank_names(spark):
    got = _one(spark, is_blank_name(F.col("v")), [(None,), ("",), ("  ",), ("\t\n",), ("N/A",), ("A",), (" a ",)])
    assert got == [True, True, True, True, True, False, False]


def test_money_and_date_display(spark):
    rows = [(Decimal("1234.50"), dt.date(2025, 4, 1)), (Decimal("0.05"), None), (Decimal("-1234567.89"), dt.date(1999, 12, 31)), (None, None)]
    got = spark.createDataFrame(rows, "m decimal(15,2), d date").select(
        format_brl_money(F.col("m")), format_dmy_date(F.col("d"))
    ).collect()
    assert [tuple(r) for r in got] == [
        ("1.234,50", "01/04/2025"), ("0,05", "-"), ("-1.234.567,89", "31/12/1999"), ("0,00", "-"),
    ]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-9999999999999.99"), max_value=Decimal("9999999999999.99"), places=2, allow_nan=False), min_size=1, max_size=40))
def test_format_then_parse_is_identity(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "m decimal(15,2)")
    back = df.select(parse_brl_amount(format_brl_money(F.col("m"))).alias("b"), "m").collect()
    assert all(r["b"] == r["m"] for r in back)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(min_value=Decimal("-99999999999.99"), max_value=Decimal("99999999999.99"), places=2, allow_nan=False),
            st.decimals(min_value=Decimal("0.01"), max_value=Decimal("99999999999.99"), places=2, allow_nan=False),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_exact_growth_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n decimal(25,2), d decimal(25,2)")
    got = df.select(divide_round_half_up(F.col("n"), F.col("d"), 2, 2, factor=100)).collect()
    for (n, d), row in zip(pairs, got):
        # half-up in hundredths of a percent, by integer division
        hundredths, _ = divmod(abs(n) * 100 * 100 * 2 + d, 2 * d)
        want = (hundredths if n >= 0 else -hundredths) / Decimal(100)
        assert row[0] == want, (n, d, row[0], want)


def test_like_search_folds_ascii_only(spark):
    names = [("SAUDE VIDA",), ("SAÚDE VIDA",), ("saúde vida",), ("A_B",), ("AXB",), ("back\\slash",)]
    df = spark.createDataFrame(names, "v string")

    def matches(term):
        return [r[0] for r in df.filter(contains_like(F.col("v"), term)).collect()]

    assert matches("saude") == ["SAUDE VIDA"]
    assert matches("saúde") == ["saúde vida"]
    assert matches("A_B") == ["A_B", "AXB"]
    assert matches("\\") == ["back\\slash"]


def test_digits_helper(spark):
    got = spark.createDataFrame([("11.222.333/0001-81",)], "v string").select(
        cnpj_digits(F.col("v")).alias("d")
    ).select("d", cnpj_digits_valid(F.col("d"))).first()
    assert tuple(got) == ("11222333000181", True)


def test_periods_of_names_without_digits_need_no_failing_cast(spark):
    names = spark.createDataFrame([("1T2023.csv",), ("2t_24.txt",), ("",), (None,)], "member string")
    found = names.select(lineage_quarter(F.col("member")), lineage_year(F.col("member")))
    assert [tuple(row) for row in found.collect()] == [(1, 2023), (0, 0), (0, 0), (0, 0)]
    assert "try_cast" not in found._jdf.queryExecution().analyzed().toString().lower()
