"""Registry files in both dialects, with companies made up for the test."""

from __future__ import annotations

import pytest

from balancete.schemas import OPERATOR_REGISTRY
from balancete.sources.registry_files import read_registry, read_registry_files


def rows(df):
    return [tuple(row)[:-1] for row in df.orderBy("registro_operadora").collect()]


def test_semicolons_and_latin_text(spark, tmp_path):
    path = tmp_path / "registry.csv"
    text = '"REGISTRO_OPERADORA";CNPJ; razao_social ;Modalidade;UF\r\n400001;"11222333000181";"SAÚDE ""A""; LTDA";Cooperativa;SP\r\n400002;;GAMA;;\r\n'
    path.write_bytes(text.encode("latin-1"))
    registry = read_registry(spark, str(path))
    assert [(f.name, f.dataType) for f in registry.schema] == [(f.name, f.dataType) for f in OPERATOR_REGISTRY]
    assert rows(registry) == [
        ("400001", "11222333000181", 'SAÚDE "A"; LTDA', None, "Cooperativa", None, "SP", None),
        ("400002", None, "GAMA", None, None, None, None, None),
    ]
    assert registry.filter("snapshot_at is null").isEmpty()


def test_commas_and_other_header_names(spark, tmp_path):
    path = tmp_path / "registry.csv"
    path.write_text("﻿CD_OPERADORA,NOME SOCIAL,CNPJ\n400003,SAÚDE B,11444777000161\n", encoding="utf-8")
    assert rows(read_registry(spark, str(path))) == [("400003", "11444777000161", "SAÚDE B", None, None, None, None, None)]


def test_a_missing_key_is_an_error(spark, tmp_path):
    path = tmp_path / "registry.csv"
    path.write_text("CNPJ;RAZAO_SOCIAL\n1;A\n")
    with pytest.raises(ValueError, match="registro_operadora"):
        read_registry(spark, str(path))
    (tmp_path / "registry.pdf").write_text("no table")
    with pytest.raises(ValueError, match="ignored"):
        read_registry(spark, str(tmp_path / "registry.pdf"))


def test_a_folder_of_files_in_all_dialects(spark, tmp_path):
    """Made-up files whose headers differ in names, order, case and quoting."""
    files = {
        "a.csv": "REGISTRO_OPERADORA;CNPJ;RAZAO_SOCIAL;MODALIDADE;UF\r\n001;N/A;\"SAÚDE; \"\"A\"\"\";;sp \r\n001;N/A;\"SAÚDE; \"\"A\"\"\";;sp \r\n".encode("latin-1"),
        "b.txt": '"uf","Nome Social"," registro ans ",cnpj,modalidade\rRN,ŁÓDŹ,2,1,X\r'.encode("utf-8-sig"),
        "c.csv": b"REG_ANS;REGISTRO_ANS;CNPJ\nwrong;3;7\n",
        "d.csv": b"CD_OPERADORA;CNPJ\n",
        "notes.pdf": b"no table",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    one = ("001", "N/A", 'SAÚDE; "A"', None, "sp ")
    found = sorted(tuple(r) for r in read_registry_files(spark, str(tmp_path)).collect())
    assert found == [one, one, ("2", "1", "ŁÓDŹ", "X", "RN"), ("3", "7", None, None, None)]
    (tmp_path / "e.csv").write_bytes(b"OPERADORA;CNPJ\n1;2\n")
    with pytest.raises(Exception, match="OPERADORA.*CNPJ"):
        read_registry_files(spark, str(tmp_path)).collect()
