"""Recognition of licences from their sentences.

A text is cut into sentences, and each normalised sentence that a licence or a
licence notice holds becomes an identifier. Licences are then recognised as
ordered sequences of identifiers, so a full licence text, a file header and a
one-line notice all count, and a lone sentence out of context does not.
SPDX-License-Identifier lines name their licences themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.license_sentences import RULES, SENTENCES
from balancete.llm.tables import read_table
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

# Every rule has a sentence with one of these, so other texts need no closer look.
STEMS = "licen|permi|warrant|liab|redistribut|unencumbered|jurisdictions|eclipse"
# A sentence ends after . ! ? : ; before white space, but not after a company's Inc. and the like,
# or at a line without letters or digits.
SENTENCE_END = re.compile(r"(?<=[.!?:;])(?<!\b[Ii]nc\.)(?<!\b[Ll]td\.)(?<!\b[Cc]orp\.)(?<!\b[Cc]o\.)\s+|\n[\W_]*\n")
SPDX_NAME = r"\(*[A-Za-z0-9][\w.+:-]*\)*"
SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)", re.IGNORECASE)
# Older names of the GNU licences, which leave open or mark with a + whether later versions count.
SPDX_OLD_NAME = re.compile(r"(A?GPL|LGPL)-(\d\.\d)(\+?)")


# What varies in the wording of the same licence sentence, in lower-case words, and what stands for it.
VARIANTS = [
    (re.compile(r"^neither the names? of .+ nor the names of (?:its|their|the|any) "), "neither the name of the copyright holder nor the names of its "),
    (re.compile(r"permission notice including the next paragraph "), "permission notice "),
    (re.compile(r"^this (?:project|software|work|package|library|code|repository|program) is (?=(?:licensed|released|distributed) under )"), ""),
    (re.compile(r"(?:(?<= license)|(?<= 2 0)) see (?:the )?(?:licen[cs]e (?:md |txt )?)+file for (?:more |full )?(?:details|information)$"), ""),
    (re.compile(r"\bapache license (?=2 0\b)"), "apache license version "),
]


def normalise(sentence: str) -> str:
    """Lower-case words and numbers, whatever stands between them or before each line; see :data:`VARIANTS`."""
    words = " ".join(re.findall(r"[^\W_]+", sentence.lower()))
    for varying, usual in VARIANTS:
        words = varying.sub(usual, words)
    return words


def spdx_statements(text: str) -> list[dict]:
    """The licences that SPDX lines name; what follows WITH is an exception to one, not a licence."""
    found = []
    for line in SPDX_LINE.finditer(text):
        for name in re.split(r"\s+(?:AND|OR)\s+", line[1], flags=re.IGNORECASE):
            name = name.split()[0].strip("()")
            if old := SPDX_OLD_NAME.fullmatch(name):
                name = f"{old[1]}-{old[2]}-{'or-later' if old[3] else 'only'}"
            found.append({"license": name, "start": line.start(), "end": line.end()})
    return found


class LicenseRules:
    def __init__(self, sentences: dict[str, str], rules: list[tuple[str, list[str]]], unknown_between: int = 2):
        # Some licence sentences hold a ; themselves and are known by their parts.
        self.parts = {i: [p for p in map(normalise, SENTENCE_END.split(s)) if p] for i, s in sentences.items()}
        self.known_parts = {part for parts in self.parts.values() for part in parts}
        self.by_first_word: dict[str, list[str]] = {}  # longest first
        for part in sorted(self.known_parts, key=lambda part: (-len(part), part)):
            self.by_first_word.setdefault(part.split(" ")[0], []).append(part)
        self.identifiers: dict[str, list[str]] = {}  # by their first part
        for identifier, parts in self.parts.items():
            self.identifiers.setdefault(parts[0], []).append(identifier)
        if missed := [i for i, rule in rules if not any(re.search(STEMS, sentences[s].lower()) for s in rule)]:
            raise ValueError(f"no sentence of these rules holds one of the stems {STEMS}: {missed}")
        self.rules = sorted(rules, key=lambda rule: -len(rule[1]))
        self.unknown_between = unknown_between

    def _known_lines(self, lines: list[str], first: int) -> int:
        """How many of the normalised lines from ``first`` on make up a known sentence, or 0."""
        for part in self.by_first_word.get(lines[first].split(" ")[0], ()):
            so_far = ""
            for number in range(first, len(lines)):
                so_far = f"{so_far} {lines[number]}".strip()
                if so_far == part:
                    return number - first + 1
                if not part.startswith(so_far + " "):
                    break
        return 0

    def _segments(self, text: str) -> list[tuple[str, int, int]]:
        """Normalised sentences with their places; an unknown one is cut at its lines, save for known ones in it."""
        found, start = [], 0
        for end in [*[(m.start(), m.end()) for m in SENTENCE_END.finditer(text)], (len(text), len(text))]:
            sentence = text[start : end[0]]
            whole = normalise(sentence)
            if "\n" in sentence and whole not in self.known_parts:
                at, number, lines = start, 0, sentence.split("\n")
                words = [normalise(line) for line in lines]
                while number < len(lines):
                    taken = (self._known_lines(words, number) if words[number] else 0) or 1
                    length = sum(map(len, lines[number : number + taken])) + taken - 1
                    found.append((" ".join(filter(None, words[number : number + taken])), at, at + length))
                    at += length + 1
                    number += taken
            else:
                found.append((whole, start, end[0]))
            start = end[1]
        return [segment for segment in found if segment[0]]

    def scan(self, text: str) -> list[dict]:
        """The licences stated in a text, in order, with their character ranges."""
        segments = self._segments(text)
        sequence = []  # identifier, number of its first and last segment
        place = 0
        while place < len(segments):
            fitting = [
                i for i in self.identifiers.get(segments[place][0], ())
                if [s[0] for s in segments[place : place + len(self.parts[i])]] == self.parts[i]
            ]
            if fitting:
                best = max(fitting, key=lambda i: len(self.parts[i]))
                sequence.append((best, place, place + len(self.parts[best]) - 1))
                place += len(self.parts[best])
            else:
                place += 1
        found, at = [], 0
        while at < len(sequence):
            for name, wanted in self.rules:
                here = sequence[at : at + len(wanted)]
                near = all(b[1] - a[2] - 1 <= self.unknown_between for a, b in zip(here, here[1:]))
                if near and [x[0] for x in here] == wanted:
                    found.append({"license": name, "start": segments[here[0][1]][1], "end": segments[here[-1][2]][2]})
                    at += len(wanted)
                    break
            else:
                at += 1
        return sorted(found + spdx_statements(text), key=lambda statement: statement["start"])


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    sentences: dict[str, str] | None = None,
    rules: list[tuple[str, list[str]]] | None = None,
) -> DataFrame:
    """``row`` (the input row without its text) and ``found``: licence, start and end of each statement.

    Null and empty texts state none. Licences come in the order of the text.
    """
    known = LicenseRules(sentences or SENTENCES, rules or RULES)
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *[name for name in docs.columns if name != text_column]).alias("row"),
        F.col(text_column).alias("text"),
    )
    row = rows.schema["row"].dataType.simpleString()
    places = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            likely = pc.fill_null(pc.match_substring_regex(text, STEMS, ignore_case=True), False).to_pylist()
            found = [known.scan(text[i].as_py()) if hit else [] for i, hit in enumerate(likely)]
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "found": pa.array(found, places)})

    return rows.mapInArrow(scan, f"row {row}, found array<struct<license: string, start: int, end: int>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, and where its first statement lies."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).select(
        "row.doc_id",
        F.array_distinct("found.license").alias("licenses"),
        F.size("found").alias("n_statements"),
        F.get("found", F.lit(0))["start"].alias("first_start"),
    )
