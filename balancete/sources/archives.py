"""Ledger files: quarterly ZIP archives and loose CSV/TXT files.

Both are inventoried (status, encoding, separator, header, line count) and
extracted into the canonical ledger columns by the same per-file rules.

An archive row holds the ZIP bytes; loose files are read with Spark's
``binaryFile`` source. The first of two ``mapInPandas`` passes opens each archive
with the standard ``zipfile`` module, describes every member and cuts its text
into chunks of whole records (about 16 MB each); the second pass parses the
chunks. A large archive or member is therefore parsed by many tasks, not by the
one that read it. No file can end the job: whatever reading one raises is put
into its description. Lines of other accounts are dropped as they are parsed; everything
after that (amount parsing, joins) runs as native Spark expressions.

Per member: lines end with a line feed, a carriage return or both; a leading
UTF-8 byte-order mark is dropped; the text is UTF-8 when
all of it decodes strictly, else ISO-8859-1; the separator is ``;`` when the
header line split on it gives 2 or more fields, else ``,``; fields may be
quoted with ``"`` and doubled quotes inside; an empty field is null. Header
names are trimmed, upper-cased and lose ``"``, and each canonical column takes
the first of its aliases present.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from balancete.functions.amounts import parse_brl_amount
from balancete.operators.ledger import EXPENSE_ACCOUNT_PREFIX
from balancete.worker_code import ship_by_value

# Accepted header names of each canonical ledger column, first present wins.
LEDGER_ALIASES = {
    "data_referencia": ("DATA", "DT_REGISTRO", "ANO_TRIMESTRE"),
    "reg_ans": ("REG_ANS", "REGISTRO_ANS", "CD_OPERADORA"),
    "cd_conta_contabil": ("CD_CONTA_CONTABIL", "CONTA"),
    "descricao": ("DESCRICAO", "DS_CONTA"),
    "vl_saldo_final": ("VL_SALDO_FINAL", "VALOR", "SALDO"),
}

# Members with these suffixes (any case) are read; others are ignored.
READ_SUFFIXES = (".csv", ".txt")

UTF8_BOM = codecs.BOM_UTF8
STATUS_READ = "read"
STATUS_IGNORED = "ignored"
STATUS_CORRUPT = "corrupt"
STATUS_UNREADABLE = "unreadable"

_CHUNK = 1 << 20
_BATCH_ROWS = 10_000

# What the first pass gives: a description of each file, and its text in chunks.
# A chunk's row repeats what is needed to parse it.
PARTS_SCHEMA = StructType(
    [
        StructField("archive_id", LongType()),
        StructField("member", StringType()),
        StructField("member_no", IntegerType()),
        StructField("status", StringType()),
        StructField("encoding", StringType()),
        StructField("separator", StringType()),
        StructField("columns", ArrayType(StringType())),
        StructField("data_lines", LongType()),
        StructField("error", StringType()),
        StructField("chunk_no", LongType()),
        StructField("first_record_no", LongType()),
        StructField("chunk", BinaryType()),
    ]
)
DESCRIPTION = ("status", "encoding", "separator", "columns", "data_lines", "error")

RAW_LINES_SCHEMA = StructType(
    [
        StructField("archive_id", LongType()),
        StructField("member", StringType()),
        StructField("member_no", IntegerType()),
        StructField("record_no", LongType()),
        StructField("data_referencia", StringType()),
        StructField("reg_ans", StringType()),
        StructField("cd_conta_contabil", StringType()),
        StructField("descricao", StringType()),
        StructField("vl_saldo_final", StringType()),
    ]
)

_LINE_FIELDS = ("data_referencia", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_final")


def is_read_member(name: str) -> bool:
    return name.lower().endswith(READ_SUFFIXES)


def _open_without_bom(opener):
    """``opener()`` gives a fresh binary stream of one file; a leading BOM is skipped."""
    buffered = io.BufferedReader(opener(), _CHUNK)
    if buffered.peek(len(UTF8_BOM))[: len(UTF8_BOM)] == UTF8_BOM:
        buffered.read(len(UTF8_BOM))
    return buffered


def detect_encoding(opener) -> str:
    """'UTF-8' if the whole file (after a BOM) decodes strictly, else 'ISO-8859-1'.

    Reading a ZIP member to its end also verifies its checksum.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("strict")
    valid = True
    with _open_without_bom(opener) as raw:
        while True:
            chunk = raw.read(_CHUNK)
            if not chunk:
                break
            if valid:
                try:
                    decoder.decode(chunk)
                except UnicodeDecodeError:
                    valid = False
        if valid:
            try:
                decoder.decode(b"", final=True)
            except UnicodeDecodeError:
                valid = False
    return "UTF-8" if valid else "ISO-8859-1"


def normalize_header(name: str) -> str:
    return name.replace('"', "").strip().upper()


def _lines(raw) -> Iterator[bytes]:
    """The lines of a binary stream with their endings, whichever of the three kinds each has."""
    rest = b""
    while chunk := raw.read(_CHUNK):
        # The last line may go on in the next chunk, as may its ending.
        *whole, rest = (rest + chunk).splitlines(keepends=True)
        yield from whole
    if rest:
        yield rest


def _read_header(line: bytes, encoding: str) -> tuple[str, list[str]]:
    """(separator, normalized header names) from the first line of a file."""
    csv.field_size_limit(sys.maxsize)
    text = line.decode(encoding).rstrip("\r\n")
    separator = ";" if len(text.split(";")) >= 2 else ","
    fields = next(csv.reader([text], delimiter=separator, quotechar='"'), [])
    return separator, [normalize_header(h) for h in fields]


def _stays_quoted(line: bytes, separator: bytes, quoted: bool) -> bool:
    """Whether a quoted field is still open at the end of a line.

    As in CSV parsing, ``"`` opens a field only at its start and a doubled one
    does not close it; anywhere else it is text. UTF-8 and ISO-8859-1 put the
    bytes of ``"`` and of the separators inside no other character.
    """
    if not quoted and b'"' not in line:
        return False
    at = 0
    while True:
        if not quoted:
            if line[at : at + 1] != b'"':
                at = line.find(separator, at) + 1
                if not at:
                    return False
                continue
            at += 1
        at = line.find(b'"', at)
        if at < 0:
            return True
        quoted = line[at + 1 : at + 2] == b'"'
        at += 2 if quoted else 1
        if not quoted:
            at = line.find(separator, at) + 1
            if not at:
                return False


def _records(lines: Iterator[bytes], separator: str) -> Iterator[bytes]:
    """Whole CSV records, cut as :mod:`csv` parses them; an empty line is one of its own."""
    open_lines: list[bytes] = []
    quoted = False
    for line in lines:
        quoted = _stays_quoted(line, separator.encode(), quoted)
        if quoted:
            open_lines.append(line)
        elif open_lines:
            yield b"".join([*open_lines, line])
            open_lines = []
        else:
            yield line
    if open_lines:
        yield b"".join(open_lines)


def count_data_records(raw, separator: str) -> int:
    """Non-empty CSV records left in a binary stream."""
    return sum(1 for record in _records(_lines(raw), separator) if record.strip(b"\r\n"))


def _role_positions(header: list[str]) -> dict[str, int | None]:
    positions = {}
    for role, aliases in LEDGER_ALIASES.items():
        positions[role] = next((header.index(a) for a in aliases if a in header), None)
    return positions


# Size of the record chunks a member is cut into before parsing.
CHUNK_BYTES = 16 << 20


def _file_parts(name: str, opener: Callable, chunk_bytes: int | None) -> Iterator[dict]:
    """The chunks of one file, if ``chunk_bytes`` is given, and then its description."""
    if not is_read_member(name):
        yield {"status": STATUS_IGNORED}
        return
    try:
        encoding = detect_encoding(opener)
        with _open_without_bom(opener) as raw:
            lines = _lines(raw)
            separator, header = _read_header(next(lines, b""), encoding)
            found = {"status": STATUS_READ, "encoding": encoding, "separator": separator, "columns": header}
            data_lines = chunk_no = size = 0
            first, held = 1, []
            for number, record in enumerate(_records(lines, separator), 1):
                data_lines += bool(record.strip(b"\r\n"))
                if chunk_bytes is None:
                    continue
                held.append(record)
                size += len(record)
                if size >= chunk_bytes:
                    yield {**found, "chunk_no": chunk_no, "first_record_no": first, "chunk": b"".join(held)}
                    chunk_no, first, held, size = chunk_no + 1, number + 1, [], 0
            if held:
                yield {**found, "chunk_no": chunk_no, "first_record_no": first, "chunk": b"".join(held)}
        yield {**found, "data_lines": data_lines}
    except Exception as error:  # damaged files make the readers raise almost anything
        yield {"status": STATUS_UNREADABLE, "error": repr(error)}


def _archive_parts(content: bytes, chunk_bytes: int | None) -> Iterator[dict]:
    """The parts of all members of an archive, or one that says why it can't be opened."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except Exception as error:  # as above
        yield {"status": STATUS_CORRUPT, "error": repr(error)}
        return
    with archive:
        members = [info for info in archive.infolist() if not info.is_dir()]
        for number, info in enumerate(members, 1):
            for part in _file_parts(info.filename, lambda: archive.open(info), chunk_bytes):
                yield {"member": info.filename, "member_no": number, **part}


def _frames(parts: Iterator[dict]) -> Iterator[pd.DataFrame]:
    """One frame for each chunk, so that no more than one is held; descriptions go together."""
    held = []
    for part in parts:
        held.append([part.get(name) for name in PARTS_SCHEMA.fieldNames()])
        if "chunk" in part or len(held) >= _BATCH_ROWS:
            yield pd.DataFrame(held, columns=PARTS_SCHEMA.fieldNames(), dtype=object)
            held = []
    if held:
        yield pd.DataFrame(held, columns=PARTS_SCHEMA.fieldNames(), dtype=object)


def split_archive_members(batches: Iterator[pd.DataFrame], chunk_bytes: int | None = CHUNK_BYTES) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: the parts of each archive (``archive_id``, ``content``)."""
    return _frames(
        {"archive_id": archive_id, **part}
        for batch in batches
        for archive_id, content in zip(batch["archive_id"], batch["content"])
        for part in _archive_parts(content, chunk_bytes)
    )


def split_files(batches: Iterator[pd.DataFrame], chunk_bytes: int | None = CHUNK_BYTES) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: the parts of loose files (``path``, ``content``); ``member`` is the path."""
    return _frames(
        {"member": path, **part}
        for batch in batches
        for path, content in zip(batch["path"], batch["content"])
        for part in _file_parts(path, lambda: io.BytesIO(content), chunk_bytes)
    )


def parsed_lines(parts: DataFrame, prefix: str = EXPENSE_ACCOUNT_PREFIX) -> DataFrame:
    """The records in the chunks of ``parts`` whose account starts with ``prefix``, values as text."""
    chunks = parts.filter("chunk is not null")
    return chunks.mapInPandas(lambda batches: parse_member_chunks(batches, prefix), RAW_LINES_SCHEMA)


def chunk_records(part) -> Iterator[tuple[int, list[str]]]:
    """The non-empty records of a chunk with their numbers in the file."""
    csv.field_size_limit(sys.maxsize)  # a field may be as long as its member
    text = io.StringIO(bytes(part.chunk).decode(part.encoding), newline="")
    records = csv.reader(text, delimiter=part.separator, quotechar='"', doublequote=True)
    return ((number, record) for number, record in enumerate(records, int(part.first_record_no)) if record)


def picked(record: list[str], positions: Iterable[int | None]) -> list[str | None]:
    """The fields at some positions; missing and empty ones are null."""
    return [(record[at] or None) if at is not None and at < len(record) else None for at in positions]


def parse_member_chunks(batches: Iterator[pd.DataFrame], prefix: str = "") -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: the data records of each chunk in canonical columns.

    With a ``prefix``, only those of accounts that start with it.
    """
    columns = RAW_LINES_SCHEMA.fieldNames()
    for batch in batches:
        for part in batch.itertuples(index=False):
            roles = _role_positions(list(part.columns))
            positions, account = [roles[field] for field in _LINE_FIELDS], [roles["cd_conta_contabil"]]
            out = []
            for number, record in chunk_records(part):
                if prefix and not (picked(record, account)[0] or "").startswith(prefix):
                    continue
                out.append((part.archive_id, part.member, part.member_no, number, *picked(record, positions)))
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=columns)


def archive_parts(archives: DataFrame, chunk_bytes: int | None = CHUNK_BYTES) -> DataFrame:
    """Every archive's members, described and cut into chunks (:data:`PARTS_SCHEMA`)."""
    return archives.select("archive_id", "content").mapInPandas(
        lambda batches: split_archive_members(batches, chunk_bytes), PARTS_SCHEMA
    )


def inventory_of(parts: DataFrame) -> DataFrame:
    """One row per member, or per archive that can't be opened: status, dialect, header, line count, error."""
    return parts.filter("chunk_no is null").select("archive_id", "member", *DESCRIPTION)


def member_inventory(archives: DataFrame) -> DataFrame:
    """The inventory of archives whose lines aren't needed."""
    return inventory_of(archive_parts(archives, None))


def expense_ledger_of(lines: DataFrame, *more: str) -> DataFrame:
    """Parsed lines in the canonical ledger columns, and ``more`` of their own.

    ``arquivo_origem`` is the member's base name; the amount is parsed from
    Brazilian-format text in the JVM.
    """
    return lines.select(
        "archive_id",
        F.regexp_extract("member", r"([^/]*)$", 1).alias("arquivo_origem"),
        "reg_ans",
        "cd_conta_contabil",
        "descricao",
        parse_brl_amount(F.col("vl_saldo_final")).alias("vl_saldo_final"),
        *more,
    )


def _spread(parts: DataFrame) -> DataFrame:
    """Chunks dealt to all tasks, as one task may have read a large archive."""
    return parts.repartition("archive_id", "member", "chunk_no")


def archive_expense_ledger(archives: DataFrame, prefix: str = EXPENSE_ACCOUNT_PREFIX) -> DataFrame:
    """Expense lines of the archives in the canonical ledger columns."""
    return expense_ledger_of(parsed_lines(_spread(archive_parts(archives)), prefix))


def _ledger_files(spark, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )


def file_parts(spark, folder: str) -> DataFrame:
    """Every CSV/TXT file under ``folder``, described and cut into chunks (:data:`PARTS_SCHEMA`)."""
    return _spread(_ledger_files(spark, folder).mapInPandas(split_files, PARTS_SCHEMA))


def file_inventory(spark, folder: str) -> DataFrame:
    """One row per file under ``folder`` with status, encoding, separator and header."""
    parts = _ledger_files(spark, folder).mapInPandas(lambda batches: split_files(batches, None), PARTS_SCHEMA)
    return parts.select(F.col("member").alias("path"), *DESCRIPTION)


def file_expense_ledger(spark, folder: str, prefix: str = EXPENSE_ACCOUNT_PREFIX) -> DataFrame:
    """Expense lines of the CSV/TXT files under ``folder``, in the canonical ledger columns.

    Each file is read with the same dialect and header rules as archive
    members; ``arquivo_origem`` is the file's base name.
    """
    ledger = expense_ledger_of(parsed_lines(file_parts(spark, folder), prefix))
    return ledger.select("reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_final", "arquivo_origem")


ship_by_value(__name__)
