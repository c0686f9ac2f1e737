"""Packing of tokenised documents into full training windows of a steady mixture.

The documents of each source form a queue. Every window takes from each queue
its share of the tokens, in turn; the fraction of a token that a queue is owed
carries over to its next windows. What a queue has given after ``k`` windows
therefore depends on ``k`` alone, so any task can cut its documents at the
window boundaries without waiting for the windows before.

The shares are those of the whole corpus, or given targets. With targets a
queue can run dry before the others, which then share the windows that follow.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balancete.llm.tables import read_table, share, shuffle_partitions
from balancete.plans.workspace import new_run_folder
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

END = 1  # the id that closes each document
MOST_STARTS = 1_000_000  # queue starts that are broadcast, about 50 MB
ROWS_AT_ONCE = 500  # texts that are held as Python strings together with their ids
LONGEST_REMEMBERED = 32  # characters; in text without spaces a word can be a whole paragraph


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(rest)}


class WordEncoder:
    """Gives the ids that ``Tokenizer.encode`` gives, word by word.

    The vocabulary drops white space, so words can be encoded on their own and
    remembered. Words of characters below U+0100 are lower-cased and split here
    and go straight to the merges; all others, and texts that hold a special
    token, go through the whole tokenizer.
    """

    LETTERS = "a-zªµºß-öø-ÿ"
    NUMBERS = "0-9²³¹¼-¾"
    BLANKS = "\t-\r \x85\xa0"
    PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{BLANKS}{LETTERS}{NUMBERS}]+")

    def __init__(self, definition: str, remembered_words: int = 400_000):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32)
        self.letters = byte_letters()
        self.remembered_words = remembered_words
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def __reduce__(self):
        return WordEncoder, (self.definition, self.remembered_words)

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.kind.char, ids).tobytes()

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            spelled = part if part.isascii() and part.isprintable() else "".join(map(self.letters.__getitem__, part.encode()))
            found = self._pack([token.id for token in self.merge(spelled)])
            if len(part) <= LONGEST_REMEMBERED:
                self.parts[part] = found
        return found

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._part(word.lower())
        if word.isascii() or max(word) < "Ā":
            return b"".join(map(self._part, self.PARTS.findall(word.lower())))
        return self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed integers of type ``kind``."""
        if any(token in text for token in self.special):
            return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.words) > self.remembered_words:
            self.words.clear()
        if len(self.parts) > self.remembered_words // 2:
            self.parts.clear()
        words = text.replace("\n", " ").split(" ")
        long = {}
        for word in set(words).difference(self.words):
            (self.words if len(word) <= LONGEST_REMEMBERED else long)[word] = self._word(word)
        if long:
            return b"".join(long[word] if word in long else self.words[word] for word in words)
        return b"".join(map(self.words.__getitem__, words))


def tokenize(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", queue_column: str = "source") -> DataFrame:
    """``id``, ``queue``, ``ids`` (packed, closed by 1), ``doc_tokens``, ``part`` and ``before``.

    ``before`` counts the tokens of the same queue in earlier rows of the same
    task, ``part``. The result is written once under the session's shared
    folder, since both numbers hold for one execution only.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        # A worker keeps a broadcast object, and with it the words it remembers, between its tasks.
        shared = share(spark, WordEncoder(file.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        end, width = encoder._pack([END]), encoder.kind.itemsize
        part, given = TaskContext.get().partitionId(), {}
        for batch in (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE)):
            ids, before = [], []
            for text, queue in zip(batch.column("text").to_pylist(), batch.column("queue").to_pylist()):
                ids.append((encoder.encode(text) if text else b"") + end)
                before.append(given.get(queue, 0))
                given[queue] = before[-1] + len(ids[-1]) // width
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "queue": batch.column("queue"),
                    "ids": pa.array(ids, pa.binary()),
                    "doc_tokens": pa.array([len(x) // width for x in ids], pa.int64()),
                    "part": pa.array([part] * len(ids), pa.int32()),
                    "before": pa.array(before, pa.int64()),
                }
            )

    rows = docs.select(
        F.col(id_column).alias("id"), F.col(queue_column).cast("string").alias("queue"), F.col(text_column).alias("text")
    )
    kind = dict(docs.dtypes)[id_column]
    path = new_run_folder(spark, "tokens")
    schema = f"id {kind}, queue string, ids binary, doc_tokens long, part int, before long"
    rows.mapInArrow(encode, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


class Mixture:
    """What each queue has given after ``k`` windows, exactly and in closed form.

    ``ends[j]`` are the tokens of queues ``0..j``. After ``k`` windows these
    queues together have given ``floor(k * window * ends[j] / total)`` tokens,
    so each window is full, and queue ``j`` is within one token of its share.
    Every queue must be due at least one token in a full window.
    ``origin`` tokens are packed before the mixture begins, if need be in the
    middle of a window.
    """

    def __init__(self, tokens: list[int], window: int, origin: int = 0):
        self.window, self.total, self.origin = window, sum(tokens), origin
        self.ends = np.cumsum([0, *tokens], dtype=object)

    def given(self, queues: int, windows: np.ndarray) -> np.ndarray:
        """Tokens that the first ``queues`` queues have given after each number of windows."""
        end = self.ends[queues]
        packed = np.clip(windows * self.window - self.origin, 0, self.total)
        if self.total * end < 2**62:
            return packed * int(end) // self.total
        return np.array([int(k) * end // self.total for k in packed], np.int64)

    def cut(self, queue: int, start: int, length: int) -> tuple[np.ndarray, ...]:
        """Pieces of the tokens ``start..start+length`` of a queue: start, length, window, offset there."""
        share = self.ends[queue + 1] - self.ends[queue]
        first = max(0, (self.origin + start * self.total // share) // self.window - 2)
        last = (self.origin + (start + length + 1) * self.total // share) // self.window + 3
        windows = np.arange(first, last + 1, dtype=np.int64)
        others = self.given(queue, windows)
        edges = self.given(queue + 1, windows) - others
        begins = np.clip(edges[:-1], start, start + length)
        lengths = np.clip(edges[1:], start, start + length) - begins
        some = lengths > 0
        earlier = np.clip(self.origin - windows[:-1] * self.window, 0, self.window)
        offsets = earlier + (others[1:] - others[:-1]) + (begins - edges[:-1])
        return begins[some] - start, lengths[some], windows[:-1][some], offsets[some]


class TargetMixture:
    """Mixtures that follow one another, each until one of its queues runs dry.

    ``weights`` are the queues' target proportions, at least two tokens of a
    window each. A queue of weight 0 waits until all others are dry.
    """

    def __init__(self, tokens: list[int], weights: list[Fraction], window: int):
        left, origin = list(tokens), 0
        self.mixtures: list[Mixture] = []
        self.starts = [[0] * len(tokens)]  # tokens that each queue gives before each mixture
        while any(left):
            live = [weight if rest else 0 for weight, rest in zip(weights, left)]
            if not any(live):
                live = left
            turns = min(Fraction(rest) / weight for rest, weight in zip(left, live) if weight)
            parts = [int(turns * weight) for weight in live]
            left = [rest - part for rest, part in zip(left, parts)]
            self.mixtures.append(Mixture(parts, window, origin))
            self.starts.append([start + part for start, part in zip(self.starts[-1], parts)])
            origin += sum(parts)

    def cut(self, queue: int, start: int, length: int) -> tuple[np.ndarray, ...]:
        """As :meth:`Mixture.cut`."""
        found = []
        for mixture, before, after in zip(self.mixtures, self.starts, self.starts[1:]):
            low, high = max(start, before[queue]), min(start + length, after[queue])
            if low < high:
                begins, *rest = mixture.cut(queue, low - before[queue], high - low)
                found.append((begins + (low - start), *rest))
        return tuple(map(np.concatenate, zip(*found)))


class Queues(NamedTuple):
    """The sources with a queue of their own, then the tokens and weights of all queues.

    All other sources share one more queue, the last. ``starts`` has a row for
    each source and task: ``source``, ``task``, ``start`` (where the task's
    tokens begin in the source) and ``source_tokens``.
    """

    sources: list[str]
    tokens: list[int]
    weights: list[Fraction]
    starts: DataFrame
    own_starts: int  # rows of ``starts`` for ``sources``, at most


def _queues(tokens: DataFrame, smallest_share: float, targets: dict[str, float] | None) -> Queues:
    """Sources below ``smallest_share`` of all tokens queue up together, so that
    no window holds slivers of them; there are at most ``1 / smallest_share``
    queues with a source of their own, whatever the number of sources. With
    targets, the sources that have one get queues of their own instead.
    """
    parts = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("tokens"))
    sources = parts.groupBy("queue").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("parts"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    own = F.col("tokens") >= total * smallest_share if targets is None else F.col("queue").isin([name for name, weight in targets.items() if weight])
    large = sources.filter(own & F.col("queue").isNotNull()).orderBy(F.desc("tokens"), "queue").collect()
    names, sizes = [row.queue for row in large], [row.tokens for row in large]
    weights = sizes if targets is None else [targets[name] for name in names]
    left = total - sum(sizes)
    if targets is None and left and large and left < total * smallest_share:  # too few for a queue: the last source joins them
        names.pop()
        left += sizes.pop()
    if left:
        weights = [*weights[: len(names)], left if targets is None else 0]
        sizes.append(left)
    source = Window.partitionBy("queue")  # one row for each task at most
    earlier = source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("queue").alias("source"),
        F.col("part").alias("task"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"),
        F.sum("tokens").over(source).alias("source_tokens"),
    )
    return Queues(names, sizes, [Fraction(weight) for weight in weights], starts, sum(row.parts for row in large))


def _interleave(rows: DataFrame) -> DataFrame:
    """``rows`` of the shared queue with ``begin``, so that every stretch of it holds its sources in proportion.

    Documents are ordered by the share of their source's tokens that comes
    before them. A hash of the source says which token of a document counts,
    or else all sources would begin together and those with one document would
    all come first. Equal ranges of that share hold about equally many tokens:
    each is summed on its own and starts after the ranges before it.
    """
    chunks = shuffle_partitions(rows.sparkSession)
    counted = F.pmod(F.xxhash64("queue"), F.lit(1_000_000)) / 1_000_000 * F.col("doc_tokens")
    rows = rows.withColumn("place", (F.col("begin") + counted) / F.col("source_tokens"))
    rows = rows.withColumn("chunk", F.least(F.floor(F.col("place") * chunks), F.lit(chunks - 1)).cast("int"))
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("number", "chunk").agg(F.sum("doc_tokens").alias("tokens"))
        .select("chunk", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("chunk_start"))
    )
    within = Window.partitionBy("chunk").orderBy("place", "queue", "begin").rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("within", F.coalesce(F.sum("doc_tokens").over(within), F.lit(0)))
    return summed.join(F.broadcast(starts), "chunk").withColumn("begin", F.col("chunk_start") + F.col("within"))


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    queue_column: str = "source",
    smallest_share: float = 1 / 64,
    targets: dict[str, float] | None = None,
) -> DataFrame:
    """The pieces of all documents: ``id``, ``start``, ``length``, ``ids`` (packed as
    unsigned little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset``.

    Every window but the last is full. Null and empty texts give their closing
    id alone, and repeated rows are packed as often as they come. Sources below
    ``smallest_share`` and rows without a source share a queue, in which their
    documents alternate in proportion to the tokens of each source.

    Windows hold the corpus's own proportions, or those of ``targets`` (weights
    by source, each 0 or at least two tokens of a window). No token is dropped for a target: once a source
    runs dry, the others fill the windows in the proportions left, and sources
    without a target or with target 0 come last.
    """
    if targets and any(weight and weight * window < 2 * sum(targets.values()) for weight in targets.values()):
        raise ValueError("each target must be 0 or at least two tokens of a window")
    tokens = tokenize(docs, tokenizer_path, id_column, text_column, queue_column)
    queues = _queues(tokens, max(smallest_share, 1 / window), targets)
    with open(tokenizer_path, encoding="utf-8") as file:
        stored = WordEncoder(file.read()).kind
    mixture = TargetMixture(queues.tokens, queues.weights, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in ("ids", "number", "begin", "doc_tokens")}
            rows, pieces, ids = [], [], []
            for row, (packed, queue, begin, length) in enumerate(zip(*columns.values())):
                found = mixture.cut(queue, begin, length)
                wide = memoryview(np.frombuffer(packed, stored).astype("<u4").tobytes())
                ids += [wide[4 * a : 4 * b].tobytes() for a, b in zip(found[0].tolist(), (found[0] + found[1]).tolist())]
                rows.append(np.full(len(found[0]), row))
                pieces.append(found)
                if len(ids) > 50_000:
                    yield _pieces(batch, rows, pieces, ids)
                    rows, pieces, ids = [], [], []
            if ids:
                yield _pieces(batch, rows, pieces, ids)

    def started(rows: DataFrame, starts: DataFrame) -> DataFrame:
        same = F.col("queue").eqNullSafe(F.col("source")) & (F.col("part") == F.col("task"))
        return rows.join(starts, same).withColumn("begin", F.col("start") + F.col("before"))

    columns = ["id", "ids", "doc_tokens", "number", "begin"]
    number = F.lit(len(queues.sources))
    for place, source in enumerate(queues.sources):
        number = F.when(F.col("queue") == source, place).otherwise(number)
    tokens = tokens.withColumn("number", number)
    own = queues.starts.filter(F.col("source").isin(queues.sources))
    if queues.own_starts <= MOST_STARTS:
        own = F.broadcast(own)
    placed = started(tokens.filter(F.col("queue").isin(queues.sources)), own).select(columns)
    if len(queues.sources) < len(queues.tokens):
        rest = tokens.filter(F.col("number") == len(queues.sources))
        placed = placed.union(_interleave(started(rest, queues.starts)).select(columns))
    kind = dict(docs.dtypes)[id_column]
    return placed.mapInArrow(
        cut, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _pieces(batch: pa.RecordBatch, rows: list, pieces: list, ids: list[bytes]) -> pa.RecordBatch:
    rows = pa.array(np.concatenate(rows))
    start, length, window, offset = (pa.array(np.concatenate(x)) for x in zip(*pieces))
    return pa.RecordBatch.from_pydict(
        {
            "id": batch.column("id").take(rows),
            "start": start,
            "length": length,
            "ids": pa.array(ids, pa.binary()),
            "doc_tokens": batch.column("doc_tokens").take(rows),
            "sequence_id": window,
            "offset": offset,
        }
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in windows of 2,048 tokens, with a checksum of its ids."""
    return packed_pieces(read_table(spark, folder, "documents"), tokenizer_dir)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
