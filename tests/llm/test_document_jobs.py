"""The jobs over a whole documents table, column by column against plain Python.

The table holds nulls, empty texts and copies.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from balancete.llm.exact_dedup import exact_duplicates
from balancete.llm.language_id import document_languages
from balancete.llm.line_dedup import documents_without_shared_lines
from balancete.llm.packing import packed_documents
from balancete.llm.sharding import shard_documents
from balancete.llm.token_counts import document_token_counts
from tests.conftest import table_folders

BLANKS = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def folder(data_dir):
    return table_folders(data_dir, ("odd", "sf0.001"))[0]


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def by_document(frame, texts):
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == len(texts) and found.keys() == texts.keys()
    return found


def test_shards(spark, folder, texts):
    found = by_document(shard_documents(spark, folder), texts)
    slots = defaultdict(list)
    for i, text in texts.items():
        row, data = found[i], (text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        slots[row.shard].append(row.slot)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())


def test_token_counts(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, row in by_document(document_token_counts(spark, folder), texts).items():
        count = len(library.encode(texts[i] or ""))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((texts[i] or "").encode()), count, count > 4096)


def test_exact_copies(spark, folder, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in texts.items()}
    first, sizes = {}, Counter(plain.values())
    for i in sorted(plain):
        first.setdefault(plain[i], i)
    for i, row in by_document(exact_duplicates(spark, folder), texts).items():
        keep = first[plain[i]]
        digest = hashlib.sha256(plain[i].encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, sizes[plain[i]], keep == i, digest)


def test_languages(spark, folder, texts):
    for i, row in by_document(document_languages(spark, folder), texts).items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert (row.lang_pred == "und") == (not any(unicodedata.category(c)[0] == "L" for c in texts[i] or ""))
        assert 0 <= row.score <= 1


def test_shared_lines(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]+", lambda found: found[0].lower(), line.strip(BLANKS))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, row in by_document(documents_without_shared_lines(spark, folder), texts).items():
        lines = (texts[i] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines), len(lines) - len(kept), digest)


def test_packed_pieces(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, filled = defaultdict(list), Counter()
    for row in packed_documents(spark, folder).collect():
        pieces[row.doc_id].append(row)
        filled[row.sequence_id] += row.length
    assert pieces.keys() == texts.keys()
    for i, rows in pieces.items():
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert {row.doc_tokens for row in rows} == {len(ids)} and sum(row.length for row in rows) == len(ids)
        for row in rows:
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    last = max(filled)
    assert all(size == 2048 for number, size in filled.items() if number != last)
