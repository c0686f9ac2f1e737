"""Misspelt names against a comparison of all pairs, on names that the test makes up."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest

from balancete.operators.similar_names import similar_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(rows, edits):
    forms, ids = {}, {}
    for name, cnpj in rows:
        if name is not None:
            plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).upper()
            forms[name] = re.sub(r"\s+", " ", plain).strip()
            ids.setdefault(name, set()).update({re.sub("[^0-9]", "", cnpj or "")} - {""})
    names = sorted(name for name, form in forms.items() if form not in ("", "N/A"))
    found = set()
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if abs(len(forms[a]) - len(forms[b])) <= edits and (d := distance(forms[a], forms[b])) <= edits:
                found.add((a, b, d, len(ids[a] | ids[b])))
    return found


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_same_pairs_as_comparing_all(spark, edits):
    chance = random.Random(5)
    words = ["SAÚDE", "VIDA", "UNIÃO", "COOPERATIVA", "DE", "TRABALHO", "MÉDICO", "PLANOS", "LTDA"]
    names = ["", " ", "N/A", "n/a", "A", "B", "AB", "BA", "ABC", "AAAAAAAAAAAA", "AAAAAAAAAAA", "ABABABABAB", "vida  plena", "VIDA\tPLENA", "Vída Plena ", "x" * 3000, "x" * 2999 + "y"]
    for _ in range(60):
        name = " ".join(chance.choices(words, k=chance.randrange(1, 6)))
        names.append(name)
        for _ in range(chance.randrange(3)):
            at = chance.randrange(len(name))
            name = name[:at] + chance.choice(["", "X", "É"]) + name[at + chance.randrange(2) :]
            names.append(name)
    rows = [(name, chance.choice([None, "N/A", "11.222.333/0001-81", "11222333000181", str(chance.randrange(20))])) for name in names] + [(None, "5")]
    table = spark.createDataFrame(rows + rows[:20], "razao_social string, cnpj string")
    found = similar_names(table, edits).collect()
    assert {tuple(row) for row in found} == all_pairs(rows, edits)
    assert len(found) == len(set(found))
