"""Documents whose five-word shingles overlap by 80 % or more (Jaccard similarity).

1. Equal texts become one node each. A node's MinHash values are cut into
   bands; nodes with an equal band are candidates.
2. Candidates are compared a few MinHash values at a time. A pair is dropped
   as soon as the chance that it reaches the threshold, given the matches so
   far, falls below a tolerance. What is left ties nodes into neighbourhoods.
3. Only for those are the texts fetched. All pairs of a neighbourhood that the
   same comparison leaves are verified exactly on their shingles.

No pair is ever a row: tasks compare blocks of nodes and return one row for
each node and block. A large group is split into blocks, each pair of which is
a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.components import connected_components, smallest_tied
from balancete.llm.tables import BLANK_RUN, join_unique, read_table, whole_runs
from balancete.plans.workspace import checkpoint_root
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

SHINGLE = 5  # words
BAND, BANDS = 4, 20  # a pair at 0.8 shares no band with a chance of 1 in 38,000
VALUES = BAND * BANDS
STEP = 16  # MinHash values compared at a time
BLOCK = 1024  # nodes
BLOCK_WORDS = 4_000_000

_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 2**63, VALUES, np.uint64)


def fewest_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After how many values a pair needs how many matches to stay.

    With every similarity equally likely beforehand, ``m`` matches in ``n``
    values leave it above the threshold with the chance that ``n + 1`` draws
    at the threshold give ``m`` successes or fewer.
    """

    def chance(matches: int, values: int) -> float:
        draws = values + 1
        return sum(comb(draws, k) * threshold**k * (1 - threshold) ** (draws - k) for k in range(matches + 1))

    return {n: next(m for m in range(n + 1) if chance(m, n) >= tolerance) for n in range(STEP, VALUES + 1, STEP)}


def shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of several texts, given the hashes of their words; texts start at ``starts``.

    A text of fewer than five words is one shingle. Texts without words must be left out.
    """
    sizes = np.diff(starts, append=len(words))
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    offsets = np.cumsum(counts) - counts
    first = np.repeat(starts - offsets, counts) + np.arange(counts.sum())
    last = np.repeat(starts + sizes, counts)
    mixed = np.full(len(first), 7, np.uint64)
    padded = np.append(words, np.zeros(SHINGLE, words.dtype)).view(np.uint64)
    for k in range(SHINGLE):
        word = np.where(first + k < last, padded[first + k], np.uint64(k))
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed, offsets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            words = batch.column("words")
            hashes, starts = shingles(words.flatten().to_numpy(), np.cumsum([0, *words.value_lengths().to_pylist()[:-1]]))
            values = np.empty((len(starts), VALUES), np.uint32)
            for k in range(VALUES):
                values[:, k] = np.minimum.reduceat((hashes * FACTORS[k] + TERMS[k]) >> np.uint64(32), starts)
            rows = pa.array([row.tobytes() for row in values], pa.binary())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "node": batch.column("node"), "signature": rows})


def _alike(values: np.ndarray, left: np.ndarray, right: np.ndarray, fewest: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs between ``left`` and ``right`` members that stay likely; within one group if both are equal."""
    first = values[:, :STEP]
    found = []
    for place, member in enumerate(left):
        others = right[place + 1 :] if left is right else right
        some = others[(first[others] == first[member]).sum(axis=1) >= fewest[STEP]]
        found.append((np.full(len(some), member), some))
    a, b = (np.concatenate(side) for side in zip(*found))
    matches = (first[a] == first[b]).sum(axis=1)
    for done in range(STEP, VALUES, STEP):
        matches = matches + (values[a, done : done + STEP] == values[b, done : done + STEP]).sum(axis=1)
        stay = matches >= fewest[done + STEP]
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def _verified(words: pa.ListArray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs reach the threshold, by their whole sets of shingles."""
    sets = {}
    for member in np.unique(np.concatenate([left, right])).tolist():
        sets[member] = np.unique(shingles(words[member].values.to_numpy(), np.zeros(1, np.int64))[0])
    if not sets:
        return np.zeros(0, bool)
    codes = np.unique(np.concatenate(list(sets.values())), return_inverse=True)[1]
    coded = dict(zip(sets, np.split(codes, np.cumsum([len(s) for s in sets.values()])[:-1])))
    mark, marked = np.zeros(len(codes), bool), None
    reached = np.zeros(len(left), bool)
    for pair in np.argsort(left, kind="stable").tolist():
        a, b = coded[left[pair]], coded[right[pair]]
        if marked is not a:
            if marked is not None:
                mark[marked] = False
            mark[a], marked = True, a
        common = np.count_nonzero(mark[b])
        reached[pair] = common >= threshold * (len(a) + len(b) - common) - 1e-9
    return reached


def _compare(fewest: dict[int, int], threshold: float | None) -> Callable:
    """Compares the members of each block (or pair of blocks); with a threshold, exactly.

    Members come in order, so each is tied to the smallest node that links lead to.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, ["task"]):
            table = table.combine_chunks()
            task = table.column("task").to_numpy()
            second = table.column("second").to_numpy()
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, VALUES)
            copies = table.column("copies").to_numpy()
            starts = np.flatnonzero(np.diff(task, prepend=task[0] - 1))
            rows, roots, links = [], [], []
            for start, size in zip(starts.tolist(), np.diff(starts, append=len(task)).tolist()):
                here = slice(start, start + size)
                sides = np.flatnonzero(~second[here]), np.flatnonzero(second[here])
                if not len(sides[1]):
                    sides = sides[0], sides[0]
                if not len(sides[0]):
                    continue
                left, right = _alike(values[here], *sides, fewest)
                if threshold is not None and len(left):
                    words = table.column("words").slice(start, size).combine_chunks()
                    real = _verified(words, left, right, threshold)
                    left, right = left[real], right[real]
                if not len(left):
                    continue
                label = smallest_tied(size, left, right)
                count = np.bincount(left, copies[here][right], size) + np.bincount(right, copies[here][left], size)
                some = np.flatnonzero(count)
                rows.append(start + some)
                roots.append(start + label[some])
                links.append(count[some].astype(np.int64))
            if rows:
                nodes = table.column("node").combine_chunks()
                yield pa.RecordBatch.from_pydict(
                    {
                        "a": nodes.take(pa.array(np.concatenate(rows))),
                        "b": nodes.take(pa.array(np.concatenate(roots))),
                        "links": np.concatenate(links),
                    }
                )

    return compare


def _in_blocks(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """Sends the nodes of each group to the tasks that compare them.

    A group of several blocks has a task for each pair of blocks; a node goes
    to all tasks of its own block, marked ``second`` where that is the later one.
    """
    own = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    spread = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)))
    return spread.withColumns(
        {
            "task": F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")),
            "second": F.col("own") > F.col("other"),
        }
    ).drop("own", "other", blocks, group)


def _words_only(text_column: str) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), BLANK_RUN, " "))


def _node(text: Column) -> Column:
    return F.unhex(F.md5(text))


def similar_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    tolerance: float = 1e-4,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``node`` (its text), ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose similarity reaches the threshold,
    copies included. ``class_id`` is the smallest identifier that a chain of
    links leads to. Words are separated by ASCII white space; a text of fewer
    than five words resembles only its copies, and a null text or one without
    words has no links and is a class of its own.
    """
    checkpoint_root(docs.sparkSession)
    fewest = fewest_matches(threshold, tolerance)
    plain = _words_only(text_column)
    texts = docs.select(F.col(id_column).alias("id"), plain.alias("text"), _node(plain).alias("node"))

    def hashed(column: str):
        return F.transform(F.split(column, " "), lambda word: F.xxhash64(word)).alias("words")

    kind = dict(docs.dtypes)[id_column]
    prints = (
        texts.filter("text != ''").select("id", "node", hashed("text"))
        .mapInArrow(_signatures, f"id {kind}, node binary, signature binary").checkpoint()
    )
    nodes = prints.groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature")
    ).checkpoint()

    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 4 * BAND * k + 1, 4 * BAND)) for k in range(BANDS)])
    banded = nodes.select("node", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    candidates = banded.join(shared, "band").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    tasks = _in_blocks(candidates, "band", "blocks").join(nodes.select("node", "copies", "signature"), "node")
    pairs = "a binary, b binary, links long"
    likely = tasks.repartition("task").sortWithinPartitions("task", "node").mapInArrow(_compare(fewest, None), pairs)

    near = connected_components(likely.select("a", "b")).withColumnRenamed("root", "near").join(nodes, "node")
    # The text of each node is that of its first document.
    first = texts.select(F.struct(F.col("id").alias("first_id"), "node").alias("key"), "text")
    near = (
        near.withColumn("key", F.struct("first_id", "node")).join(first, "key").dropDuplicates(["key"])
        .select("node", "near", "copies", "signature", "text").checkpoint()
    )
    words = F.length("text") / 6
    blocks = near.groupBy("near").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(words) / BLOCK_WORDS)).cast("int").alias("blocks"),
        F.count("*").alias("members"),
    )
    verified = (
        _in_blocks(join_unique(near, blocks, "near", "members"), "near", "blocks")
        .repartition("task").sortWithinPartitions("task", "node")
        .select("task", "second", "node", "copies", "signature", hashed("text"))
        .mapInArrow(_compare(fewest, threshold), pairs).checkpoint()
    )
    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    tied = connected_components(verified.select("a", "b")).join(nodes.select("node", "first_id"), "node")
    classes = join_unique(tied, tied.groupBy("root").agg(F.min("first_id").alias("class_id"), F.count("*").alias("members")), "root", "members")
    found = (
        nodes.select("node", "first_id", "copies").join(links, "node", "left").join(classes.select("node", "class_id"), "node", "left")
        .select("node", "copies", F.coalesce("class_id", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        .checkpoint()
    )
    wordless = texts.filter("text = ''").select("id", "node", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return join_unique(prints.select("id", "node"), found, "node", "copies").select("id", "node", "class_id", "n_links").union(wordless)


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each class of :func:`similar_documents`, that of the smallest identifier."""
    node = _node(_words_only(text_column))
    classes = similar_documents(docs, id_column, text_column).withColumn("wordless", F.col("node") == F.unhex(F.md5(F.lit(""))))
    first = F.min(F.struct("id", "node")).alias("key")
    kept = classes.filter("id <=> class_id").groupBy("class_id", "wordless").agg(first).select("key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_column).alias("id"), node.alias("node")).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return similar_documents(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "n_links"
    )
