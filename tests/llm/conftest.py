"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text[, source[, lang]])`` rows over several partitions."""

    def build(rows, partitions: int = 3):
        full = [
            (row[0], row[1], row[3] if len(row) > 3 else "en", row[2] if len(row) > 2 else "s1", len(row[1] or ""))
            for row in rows
        ]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return build
