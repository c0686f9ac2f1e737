"""Language identification of whole texts and of the spans inside them.

Each word gets a score for every language from the letter triples it is made
of. The script of a word narrows the languages first. The best sequence of
labels is then found with a penalty on every switch (Viterbi), so a lone odd
word keeps the language around it while a quoted passage gets its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.tables import read_table, share
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

UNKNOWN = "und"
TRIPLES = 2**16  # hash buckets of letter triples
CHUNK = 1_000_000  # characters that are scored at a time
# How far the mean log-probability of a text's triples may lie below that of the labelled texts.
# Texts in a language of their own lie 3 to 6 below; a short text may be odd by chance.
LARGEST_GAP = 2.5
CHANCE_GAP = 5.0  # by the root of the number of letters

# First code points of the ranges that scripts lie in: Latin, Greek, Cyrillic, Armenian,
# Hebrew, Arabic, Indic scripts, Thai and its neighbours, Georgian, Hangul, Ethiopic, other
# scripts, Latin and Greek additions, symbols, kana, ideographs, other scripts, Hangul, ideographs.
SCRIPT_STARTS = [
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0E00, 0x10A0, 0x1100, 0x1200, 0x13A0,
    0x1E00, 0x2000, 0x3040, 0x3400, 0xA000, 0xAC00, 0xF900,
]


@dataclass
class Letters:
    """Which characters belong to words, and their lower case."""

    in_word: np.ndarray  # 1: a letter, 2: a mark that may follow one
    lower: np.ndarray

    @classmethod
    def build(cls) -> Letters:
        characters = list(map(chr, range(0x34000)))
        word = np.array([" LM".find(unicodedata.category(c)[0]) for c in characters]).clip(0).astype(np.uint8)
        lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in characters], np.uint32)
        return cls(word, lower)


class Words:
    """The words of several texts: where they lie and the letter triples in them."""

    def __init__(self, texts: list[str], letters: Letters):
        joined = " " + " ".join(texts) + " "
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.minimum(codes, len(letters.lower) - 1)
        kinds = letters.in_word[codes]
        inside = kinds > 0
        if ((kinds[1:] == 2) & ~inside[:-1]).any():  # marks without a letter before them, as in emoji
            places = np.arange(len(codes))
            letter, gap = (np.maximum.accumulate(np.where(some, places, 0)) for some in (kinds == 1, ~inside))
            inside &= letter > gap
        codes = np.where(inside, letters.lower[codes], 0).astype(np.uint32)
        at = np.flatnonzero(inside)
        mixed = codes[at - 1] * np.uint32(2654435761) + codes[at] * np.uint32(2246822519) + codes[at + 1] * np.uint32(3266489917)
        self.triples = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263)) >> np.uint32(16)
        self.first = np.flatnonzero(~inside[at - 1])  # of each word, among the letters
        self.size = np.diff(self.first, append=len(at))
        text_starts = np.cumsum([1, *[len(text) + 1 for text in texts]])
        start = at[self.first]
        self.bounds = np.searchsorted(start, text_starts)  # of each text, among the words
        self.start = start - np.repeat(text_starts[:-1], np.diff(self.bounds))
        self.script = np.searchsorted(SCRIPT_STARTS, codes[start], side="right") - 1


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-probability of each triple, by language
    candidates: np.ndarray  # whether a script is in use, by script and language
    letters: Letters
    typical: np.ndarray  # mean log-probability of the triples of labelled texts, by language
    used_scripts: np.ndarray  # whether any language uses a script
    switch_penalty: float = 12.0

    def _scores(self, words: Words, scores: np.ndarray) -> np.ndarray:
        return np.where(self.candidates[words.script], scores, scores.min(axis=1, keepdims=True) - 100)

    def _labels(self, words: Words, scores: np.ndarray) -> np.ndarray:
        """The best label of every word; texts advance side by side, longest first."""
        scores = self._scores(words, scores)
        lengths = np.diff(words.bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = words.bounds[:-1][order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each step
        own = np.arange(len(self.languages), dtype=np.int16)
        came_from = np.empty(scores.shape, np.int16)
        best = np.zeros((len(starts), len(own)), scores.dtype)
        for step, texts in enumerate(running):
            rows = starts[:texts] + step
            before = best[:texts]
            top = before.argmax(axis=1)
            switched = before[np.arange(texts), top][:, None] - self.switch_penalty
            came_from[rows] = np.where(before >= switched, own, top[:, None])
            best[:texts] = np.maximum(before, switched) + scores[rows]
        labels = np.empty(len(scores), np.int16)
        label = best.argmax(axis=1)
        for step in range(len(running) - 1, -1, -1):
            texts = running[step]
            rows = starts[:texts] + step
            labels[rows] = label[:texts]
            label[:texts] = came_from[rows, label[:texts]]
        return labels

    def predict(self, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
        """For each text its main language, the share of letters in it, and its spans."""
        return [found[:3] for found in self.examine(texts)]

    def _familiar(self, words: Words, scores: np.ndarray, labels: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
        """Whether each text looks like the labelled ones: mostly in their scripts, and made of their triples."""
        gaps = self.typical[labels] * words.size - scores[np.arange(len(labels)), labels]
        letters = np.maximum(np.bincount(text_of, words.size, texts), 1)
        readable = np.bincount(text_of, words.size * self.used_scripts[words.script], texts) >= letters / 2
        return readable & (np.bincount(text_of, gaps, texts) / letters <= LARGEST_GAP + CHANCE_GAP / np.sqrt(letters))

    def examine(self, texts: list[str]) -> list[tuple[str, float, list[dict], bool]]:
        """What :meth:`predict` gives, and whether the text is in a learned language at all."""
        words = Words(texts, self.letters)
        if not len(words.first) or not self.languages:
            return [(UNKNOWN, 0.0, [], False)] * len(texts)
        scores = np.add.reduceat(self.weights[words.triples], words.first, axis=0)
        labels = self._labels(words, scores)
        text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        letters = np.zeros((len(texts), len(self.languages)))
        np.add.at(letters, (text_of, labels), words.size)
        change = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text_of, prepend=-1) != 0))
        last = np.append(change[1:], len(labels)) - 1
        spans: list[list[dict]] = [[] for _ in texts]
        ends = (words.start + words.size)[last]
        for text, start, end, label in zip(*(x.tolist() for x in (text_of[change], words.start[change], ends, labels[change]))):
            spans[text].append({"start": start, "end": end, "lang": self.languages[label]})
        total, main = letters.sum(axis=1), letters.argmax(axis=1)
        share = letters.max(axis=1) / np.maximum(total, 1)
        familiar = self._familiar(words, scores, labels, text_of, len(texts)).tolist()
        return [
            (self.languages[m], float(s), found, known) if found else (UNKNOWN, 0.0, [], False)
            for m, s, found, known in zip(main, share, spans, familiar)
        ]


def _chunks(texts: list[str]) -> Iterator[list[int]]:
    """Rows of similar length, about CHUNK characters at a time."""
    chunk, size = [], 0
    for row in sorted(range(len(texts)), key=lambda row: len(texts[row])):
        if chunk and size + len(texts[row]) > CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += len(texts[row])
    if chunk:
        yield chunk


def learn_languages(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", documents_per_language: int = 3000
) -> LanguageModel:
    """Fits letter-triple frequencies to labelled texts.

    At most about ``documents_per_language`` texts of each language are used,
    picked by a hash of the text; a bound suffices, as the model has a fixed
    number of parameters. Rows without a text or a label are passed over.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    letters = Letters.build()
    shared = share(docs.sparkSession, letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for text, lang in zip(texts, langs):
                words = Words([text], shared.value)
                here = found.setdefault(lang, np.zeros(TRIPLES + len(SCRIPT_STARTS), np.int64))
                here[:TRIPLES] += np.bincount(words.triples, minlength=TRIPLES)
                here[TRIPLES:] += np.bincount(words.script, words.size, len(SCRIPT_STARTS)).astype(np.int64)
        for lang, here in found.items():
            some = np.flatnonzero(here)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(some), pa.string()), "bucket": some.astype(np.int32), "n": here[some]}
            )

    fraction = F.lit(0.0)
    for lang in languages:
        fraction = F.when(F.col("lang") == lang, documents_per_language / counts[lang]).otherwise(fraction)
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < fraction * 1_000_000)
    table = np.zeros((TRIPLES + len(SCRIPT_STARTS), len(languages)), np.int64)
    # One row for each language and bucket at most.
    for row in sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect():
        table[row.bucket, languages.index(row.lang)] = row.n
    seen, scripts = table[:TRIPLES] + 0.5, table[TRIPLES:]
    weights = np.log(seen / seen.sum(axis=0)).astype(np.float32)
    candidates = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    used = candidates.any(axis=1)
    candidates |= ~used[:, None]  # a script that no language uses excludes none
    typical = (table[:TRIPLES] * weights).sum(axis=0) / np.maximum(table[:TRIPLES].sum(axis=0), 1)
    return LanguageModel(languages, weights, candidates, letters, typical, used)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``row`` (the input row without its text), ``lang_pred``, ``score``, ``spans`` and ``familiar``.

    ``score`` is the share of letters in the main language. ``spans`` are the
    character ranges of each language in order. A text that is null or has no
    letter is ``und`` with score 0. ``familiar`` is false for texts that look
    like none of the learned languages; ``lang_pred`` is then the closest one.
    """
    shared = share(docs.sparkSession, model)
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *[name for name in docs.columns if name != text_column]).alias("row"),
        F.col(text_column).alias("text"),
    )
    row = rows.schema["row"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found: list = [None] * len(texts)
            for chunk in _chunks(texts):
                for place, result in zip(chunk, shared.value.examine([texts[place] for place in chunk])):
                    found[place] = result
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch.column("row"),
                    "lang_pred": pa.array([x[0] for x in found], pa.string()),
                    "score": pa.array([x[1] for x in found], pa.float64()),
                    "spans": pa.array([x[2] for x in found], spans),
                    "familiar": pa.array([x[3] for x in found], pa.bool_()),
                }
            )

    schema = f"row {row}, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>, familiar boolean"
    return rows.mapInArrow(identify, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text_column: str = "text", least_share: float = 0.35) -> DataFrame:
    """``docs`` without texts that are in no learned language, or in so many that none has ``least_share`` of it."""
    found = identify_languages(docs.withColumn("identified text", F.col(text_column)), model, "identified text")
    kept = found.filter(F.col("familiar") & (F.col("score") >= least_share))
    return kept.select(*[F.col("row")[name].alias(name) for name in docs.columns])


def held_out(id_column: str = "doc_id") -> Column:
    """One fifth of the documents, by identifier, that the model never learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id", F.coalesce(held_out("row.doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
