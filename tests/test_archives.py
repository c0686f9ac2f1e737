"""ZIP extraction on archives built by the test, one per awkward case."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from balancete.sources.archives import archive_expense_ledger, member_inventory
from balancete.schemas import LEDGER_ARCHIVES


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


# Made-up ledger files in the dialects and header variants seen in real archives.
LATIN1 = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\r\n2025-01-01;400001;411;DESPESA MÉDICA;1.234,56\r\n2025-01-01;400002;311;RECEITA;9,00\r\n".encode("latin-1")
UTF8_BOM_COMMA = "﻿REGISTRO_ANS,\"DT_REGISTRO\",CONTA,\"DS_CONTA\",VALOR\r\n400003,2025-01-01,41,\"CONSULTA, \"\"GERAL\"\"\",\"10,50\"\r\n".encode("utf-8")
ALIASED_ORDER = " vl_saldo_final ;cd_operadora;conta\r\n-5,00;400004;4\r\n".encode("utf-8")
NO_DESCRIPTION = "REG_ANS;CD_CONTA_CONTABIL;VALOR\n400005;46;7,00\n".encode("utf-8")
NO_ACCOUNT = "REG_ANS;DESCRICAO;VALOR\n400006;X;8,00\n".encode("utf-8")
HEADER_ONLY = "REG_ANS;CD_CONTA_CONTABIL;VALOR\r\n".encode("utf-8")
EMPTY_FIELDS = "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VALOR\n;41;;\n".encode("utf-8")


@pytest.fixture(scope="module")
def archives(spark):
    good = _zip(
        {
            "1T2025.csv": LATIN1,
            "sub/dir/1T2025_B.TXT": UTF8_BOM_COMMA,
            "outro.Csv": ALIASED_ORDER,
            "sem_desc.txt": NO_DESCRIPTION,
            "sem_conta.csv": NO_ACCOUNT,
            "vazio.csv": HEADER_ONLY,
            "campos.csv": EMPTY_FIELDS,
            "leia-me.pdf": b"%PDF-1.4 not a ledger",
        }
    )
    corrupt = good[: len(good) // 2]
    rows = [(1, "1T2025.zip", None, good), (2, "2T2025.zip", None, corrupt)]
    import datetime as dt

    rows = [(i, n, dt.datetime(2025, 5, 1), c) for i, n, _, c in rows]
    return spark.createDataFrame(rows, LEDGER_ARCHIVES)


def test_inventory(archives):
    got = {(r.archive_id, r.member): r for r in member_inventory(archives).collect()}
    assert got[(2, None)].status == "corrupt"
    latin = got[(1, "1T2025.csv")]
    assert (latin.status, latin.encoding, latin.separator, latin.data_lines) == ("read", "ISO-8859-1", ";", 2)
    assert latin.columns == ["DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"]
    bom = got[(1, "sub/dir/1T2025_B.TXT")]
    assert (bom.encoding, bom.separator, bom.columns) == ("UTF-8", ",", ["REGISTRO_ANS", "DT_REGISTRO", "CONTA", "DS_CONTA", "VALOR"])
    assert got[(1, "outro.Csv")].columns == ["VL_SALDO_FINAL", "CD_OPERADORA", "CONTA"]
    assert got[(1, "vazio.csv")].data_lines == 0
    assert got[(1, "leia-me.pdf")].status == "ignored"
    assert got[(1, "leia-me.pdf")].encoding is None
    assert len(got) == 9


def test_extracted_expense_lines(archives):
    rows = sorted(
        (tuple(r) for r in archive_expense_ledger(archives).collect()),
        key=lambda r: (r[1], r[2] or ""),
    )
    assert rows == sorted(
        [
            (1, "1T2025.csv", "400001", "411", "DESPESA MÉDICA", Decimal("1234.56")),
            (1, "1T2025_B.TXT", "400003", "41", 'CONSULTA, "GERAL"', Decimal("10.50")),
            (1, "outro.Csv", "400004", "4", None, Decimal("-5.00")),
            (1, "sem_desc.txt", "400005", "46", None, Decimal("7.00")),
            (1, "campos.csv", None, "41", None, None),
        ],
        key=lambda r: (r[1], r[2] or ""),
    )


def test_loose_files_follow_the_same_rules(spark, tmp_path):
    from balancete.sources.archives import file_expense_ledger, file_inventory

    (tmp_path / "sub").mkdir()
    (tmp_path / "1T2025.csv").write_bytes(LATIN1)
    (tmp_path / "sub" / "1T2025_B.TXT").write_bytes(UTF8_BOM_COMMA)
    (tmp_path / "leia-me.pdf").write_bytes(b"%PDF-1.4 not a ledger")
    rows = sorted(tuple(r) for r in file_expense_ledger(spark, str(tmp_path)).collect())
    assert rows == [
        ("400001", "411", "DESPESA MÉDICA", Decimal("1234.56"), "1T2025.csv"),
        ("400003", "41", 'CONSULTA, "GERAL"', Decimal("10.50"), "1T2025_B.TXT"),
    ]
    statuses = sorted((r.path.rsplit("/", 1)[-1], r.status, r.encoding) for r in file_inventory(spark, str(tmp_path)).collect())
    assert statuses == [("1T2025.csv", "read", "ISO-8859-1"), ("1T2025_B.TXT", "read", "UTF-8"), ("leia-me.pdf", "ignored", None)]


def _records_via_chunks(content: bytes, chunk_bytes: int):
    import pandas as pd

    from balancete.sources.archives import parse_member_chunks, split_archive_members

    parts = split_archive_members(iter([pd.DataFrame({"archive_id": [7], "content": [content]})]), chunk_bytes)
    chunks = [part for part in parts if part["chunk"].notna().all()]
    frames = list(parse_member_chunks(iter(chunks)))
    rows = [tuple(r) for f in frames for r in f.drop(columns="member_no").itertuples(index=False)]
    return len(chunks), rows


def test_chunk_edges_never_split_a_record():
    import csv as pycsv
    import io as pyio

    from balancete.sources.archives import count_data_records

    # made-up member: quoted descriptions with newlines, doubled quotes and separators
    lines = ["REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VALOR"]
    for i in range(200):
        desc = f'"linha {i}\r\ncom ""aspas"" e ; separador"' if i % 3 == 0 else f"simples {i}"
        lines.append(f"4000{i:02d};41{i % 7};{desc};{i},50")
        if i % 17 == 0:
            lines.append("")
    text = "\r\n".join(lines) + "\r\n"
    content = _zip({"1T2025.csv": text.encode("utf-8")})
    n_small, small = _records_via_chunks(content, 64)
    n_big, big = _records_via_chunks(content, 1 << 30)
    assert n_small > 10 and n_big == 1
    assert small == big
    assert len(big) == 200
    assert {r[6] for r in big if r[5] == "410"} >= {'linha 0\r\ncom "aspas" e ; separador'}
    body = text.split("\r\n", 1)[1].encode("utf-8")
    want = sum(1 for rec in pycsv.reader(pyio.StringIO(body.decode("utf-8"), newline=""), delimiter=";") if rec)
    assert count_data_records(pyio.BytesIO(body), ";") == want == 200


def test_damaged_encrypted_and_unsupported_members_are_reported(spark):
    """Each archive has one good member beside a bad one; the bytes are damaged by the test."""
    good, header = b"REG_ANS;CONTA;VALOR\n1;41;2,00\n", b"REG_ANS;CONTA;VALOR\n"
    plain = _zip({"good.csv": good, "bad.csv": header + b"1;41;3,00\n" * 500})
    entry = plain.rindex(b"PK\x01\x02")  # the directory entry of bad.csv, the last member
    local = plain.index(b"bad.csv") - 30
    data = local + 30 + len(b"bad.csv")

    def changed(*places):
        content = bytearray(plain)
        for at, value in places:
            content[at] = value
        return bytes(content)

    broken = [
        changed(*[(data + i, 0xFF) for i in range(12)]),
        changed((entry + 8, 1), (local + 6, 1)),  # encrypted
        changed((entry + 10, 9), (local + 8, 9)),  # Deflate64
    ]
    rows = [(i, "a.zip", datetime(2025, 1, 1), content) for i, content in enumerate(broken)]
    archives = spark.createDataFrame(rows, LEDGER_ARCHIVES)
    found = {(r.archive_id, r.member): r.status for r in member_inventory(archives).collect()}
    assert found == {(i, m): s for i in range(3) for m, s in (("good.csv", "read"), ("bad.csv", "unreadable"))}
    assert archive_expense_ledger(archives).count() == 3


def test_long_fields_and_stray_quotes(spark):
    text = b'REG_ANS;CONTA;DESCRICAO;VALOR\n1;41;TUBO 3" ACO;1,00\n2;41;"a ""b""\n;c";2,00\n3;41;' + b"x" * 200_000 + b";3,00\n"
    archives = spark.createDataFrame([(1, "a.zip", datetime(2025, 1, 1), _zip({"a.csv": text}))], LEDGER_ARCHIVES)
    assert member_inventory(archives).first().data_lines == 3
    found = {r.reg_ans: r.descricao for r in archive_expense_ledger(archives).collect()}
    assert found == {"1": 'TUBO 3" ACO', "2": 'a "b"\n;c', "3": "x" * 200_000}
    chunks, cut = _records_via_chunks(_zip({"a.csv": text}), 10)
    assert chunks == 3 and cut == _records_via_chunks(_zip({"a.csv": text}), 1 << 30)[1]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_all_line_endings_give_the_same_lines_and_counts(spark, ending):
    lines = ["REG_ANS;CONTA;DESCRICAO;VALOR", "1;41;a;1,00", "", "2;42;\"b\nc\rd\";2,00", "3;31;x;3,00", "4;43;\"e\"\"\";4,00"]
    text = ending.join(lines).encode()
    archives = spark.createDataFrame([(1, "a.zip", datetime(2025, 1, 1), _zip({"a.csv": text, "b.csv": text + ending.encode()}))], LEDGER_ARCHIVES)
    found = {r.member: (r.status, r.columns, r.data_lines) for r in member_inventory(archives).collect()}
    assert found == dict.fromkeys(["a.csv", "b.csv"], ("read", ["REG_ANS", "CONTA", "DESCRICAO", "VALOR"], 4))
    ledger = sorted((r.arquivo_origem, r.reg_ans, r.descricao) for r in archive_expense_ledger(archives).collect())
    assert ledger == [(m, *line) for m in ("a.csv", "b.csv") for line in (("1", "a"), ("2", "b\nc\rd"), ("4", 'e"'))]
    for chunk_bytes in (1, 20):
        assert len(_records_via_chunks(_zip({"a.csv": text}), chunk_bytes)[1]) == 4


def test_line_endings_across_the_bytes_read_at_a_time(monkeypatch):
    import io as pyio

    from balancete.sources import archives as source

    text = b"a;b\r\n1;2\r3;4\n\r\n5;6\n\r7;8"
    for size in range(1, 12):
        monkeypatch.setattr(source, "_CHUNK", size)
        assert list(source._lines(pyio.BytesIO(text))) == text.splitlines(keepends=True)


def test_bad_archives_are_reported_and_the_others_read(spark):
    """The bytes are damaged by the test; every archive but the first is bad in its own way."""
    from balancete.plans.publish import ingest_archives
    from balancete.plans.workspace import new_run_folder

    good = _zip({"1T2025.csv": b"REG_ANS;CONTA;VALOR\r1;41;2,00\r"})
    newer = bytearray(good)
    newer[good.rindex(b"PK\x01\x02") + 6] = 99  # the ZIP version needed to read the member
    contents = [good, bytes(newer), b"", b"PK", good[:-10], b"\x00" * 100, None]
    rows = [(i, "a.zip", datetime(2025, 1, 1), content) for i, content in enumerate(contents)]
    archives = spark.createDataFrame(rows, LEDGER_ARCHIVES)
    ledger, report = ingest_archives(spark, archives, new_run_folder(spark, "test-ingest"))
    assert [(r.archive_id, r.reg_ans) for r in ledger.collect()] == [(0, "1")]
    statuses = {r.archive_id: (r.status, r.error is None) for r in report.collect()}
    assert statuses == {0: ("read", True)} | dict.fromkeys(range(1, 7), ("corrupt", False))
