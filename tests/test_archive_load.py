"""Archives loaded into the star schema, refiled members and crawls, on made-up rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

from balancete.operators.reachability import reachable
from balancete.operators.refilings import landed_lines, refiled_members
from balancete.plans.archive_load import load_archives
from balancete.plans.expense_flow import ExpenseFlow
from balancete.schemas import LEDGER_ARCHIVES, LEDGER_LINES, OPERATOR_REGISTRY
from balancete.sources.listings import listing_links
from tests.test_archives import _zip
from tests.test_settlement import line

DAY = datetime(2025, 1, 1)
HEADER = b"REG_ANS;CONTA;VALOR\n"


def operator(number, cnpj, name, taken=DAY):
    return (number, cnpj, name, None, None, "Natal", "RN", None, taken)


def test_archives_join_the_published_schema_once(spark, tmp_path):
    registry = [
        operator("400001", "11222333000181", "UM"),
        operator("400009", "11222333000181", "UM, OUTRO NOME"),
        operator("400002", "11444777000161", "DOIS"),
        operator("400003", "11444777000161", "DOIS, OUTRO NOME"),
        operator("400004", "123", "INVALIDA"),
    ]
    registry = spark.createDataFrame(registry, OPERATOR_REGISTRY)
    flow = ExpenseFlow(spark.createDataFrame([line(1, "41", "10,00"), line(2, "41", "0,00", operator="400009")], LEDGER_LINES), registry)
    first = _zip({"a/1T2025.csv": HEADER + b"400009;41;2,00\n400003;41;3,00\n400002;41;4,00\n400004;41;5,00\n400001;31;6,00\n400001;41;0\n"})
    second = _zip({"2T2025.csv": HEADER + b"400002;41;7,00\n400002;41;7,00\n"})
    archives = spark.createDataFrame([(1, "a.zip", DAY, first), (2, "b.zip", DAY, second), (3, "c.zip", DAY, b"no archive")], LEDGER_ARCHIVES)
    for some in (archives.filter("archive_id = 1"), archives, archives):
        entries = load_archives(spark, some, flow, str(tmp_path))
    found = sorted((r.archive_id, r.CNPJ, r.RazaoSocial, r.Ano, r.Trimestre, str(r.ValorDespesas)) for r in entries.collect())
    assert found == [
        (1, "11222333000181", "UM", 2025, 1, "2.00"),  # named by the landed lines
        (1, "11444777000161", "DOIS, OUTRO NOME", 2025, 1, "3.00"),  # named by its first line in the archives
        (1, "11444777000161", "DOIS, OUTRO NOME", 2025, 1, "4.00"),
        (2, "11444777000161", "DOIS, OUTRO NOME", 2025, 2, "7.00"),
        (2, "11444777000161", "DOIS, OUTRO NOME", 2025, 2, "7.00"),
    ]
    fact, dimension = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("fact_despesas", "dim_operadoras"))
    assert (fact.count(), fact.agg({"valor_despesa": "sum"}).first()[0]) == (6, Decimal("33.00"))
    assert sorted(r.razao_social for r in dimension.collect()) == ["DOIS, OUTRO NOME", "UM"]
    assert [r.archive_id for r in spark.read.parquet(f"{tmp_path}/archive_rejected").collect()] == [1]
    report = {r.archive_id: r.status for r in spark.read.parquet(f"{tmp_path}/archive_report").collect()}
    assert report == {1: "read", 2: "read", 3: "corrupt"}


def test_refiled_lines_are_matched_once_each(spark):
    copies = [line(1, "41", "1,00")] * 3 + [line(n, "41", "1,00") for n in (2, 3)] + [line(4, "42", "5,00"), line(5, "31", "9,00")]
    other = [line(n, "41", "1,00", member="0T2025.csv") for n in range(3)] + [line(9, "42", "0,00", member="0T2025.csv")]
    landed = landed_lines(spark.createDataFrame(copies + other, LEDGER_LINES))
    one, five = Decimal("1.00"), Decimal("5.00")
    new = [(1, "x.csv", "400001", "41", one)] * 9 + [(1, "x.csv", "400001", "42", five), (1, "x.csv", None, "42", five)]
    new += [(2, "x.csv", "400001", "41", one), (3, "x.csv", "400001", "43", one), (4, "x.csv", "400001", "43", Decimal(0))]
    table = spark.createDataFrame(new, "archive_id long, arquivo_origem string, reg_ans string, cd_conta_contabil string, amount decimal(15,2)")
    found = {r.archive_id: tuple(r)[2:] for r in refiled_members(table, landed).collect()}
    assert found == {
        1: (10, "a.zip", "1T2025.csv", 4, 0.4),
        2: (1, "a.zip", "0T2025.csv", 1, 1.0),  # as many in both files: the first by name
        3: (1, None, None, 0, 0.0),
    }


def test_a_crawl_follows_folders_through_loops(spark):
    root = "http://h.example/"
    html = {
        "": '<a href="a/">a</a><a href="b/">b</a><a href="top.zip">z</a>',
        "a/": '<a href="http://h.example/">up</a><a href="c/">c</a><a href="http://h.example/top.zip">z</a>',
        "a/c/": '<a href="deep.ZIP">z</a><a href="http://h.example/a/">loop</a><a href="gone/">g</a>',
        "lost/": '<a href="lost.zip">z</a><a href="http://h.example/a/">a</a>',
    }
    rows = [(n, root + url, min(url.count("/"), 4) if url != "lost/" else 2, DAY, text) for n, (url, text) in enumerate(html.items())]
    rows.append((9, root, 0, DAY, '<a href="later.zip">z</a>'))  # fetched twice
    pages = spark.createDataFrame(rows, "page_id long, url string, depth int, fetched_at timestamp, html string")
    found = [(r.url.removeprefix(root), r.kind, r.hops) for r in reachable(pages, listing_links(pages, None)).collect()]
    assert Counter(found) == Counter(
        [
            ("", "folder", 0), ("a/", "folder", 1), ("a/c/", "folder", 2), ("b/", "unfetched", 1), ("a/c/gone/", "unfetched", 3),
            ("top.zip", "archive", 1), ("later.zip", "archive", 1), ("a/c/deep.ZIP", "archive", 3), ("lost/", "orphan", None),
        ]
    )
