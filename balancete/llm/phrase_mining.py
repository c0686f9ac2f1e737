"""Phrases whose words occur together more often than apart, mined in two passes over the texts.

Most phrases of several words are rare, so the first pass counts only their 64-bit
hashes, of all lengths at once. Tasks sort the hashes of their texts and pass them on in
packed blocks, one for each range of hashes; the ranges are then counted apart from
each other. Hashes that occur often enough set a bit in a table of fixed size.

The second pass counts single words, and those longer phrases that have a bit. The
few rare ones that share a bit with another are dropped by their exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.llm.tables import join_unique, read_table, share
from balancete.plans.workspace import new_run_folder
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

UNKNOWN = "und"
TABLE_BITS = 27  # the table of frequent phrases has 2^27 bits, 16 MB
RANGE_BITS = 10  # hashes are counted in 2^10 ranges
HASHED_BYTES = 256  # longer words are hashed by their first bytes and their length
WORDS = 1_000_000  # words whose phrases are added up before their counts are passed on
TEXT_BYTES = 4_000_000  # texts whose words are counted together
RANKED_PARTS = 64
BLANK, PIECE = 1, 2

# What each byte is to words and pieces of text.
KINDS = np.zeros(256, np.uint8)
KINDS[[*b" \t"]] = BLANK
KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = PIECE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of several texts, with the number of the piece and of the text that each is in."""
    encoded = [text.encode() for text in texts]
    data = LOWER[np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)]
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kinds == 0]))
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return words, np.searchsorted(np.flatnonzero(kinds == PIECE), starts), np.searchsorted(text_ends, starts, "right")


def numbered(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers the different values; where each occurs first, and the number of each value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)), codes


def mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.append(np.frombuffer(data or b"", np.uint8)[: offsets[-1]], np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    at, left = offsets[:-1], np.diff(offsets)
    hashes = mixed(left.astype(np.uint64))
    left, some = np.minimum(left, HASHED_BYTES), np.arange(len(words))
    while len(some):
        unused = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        hashes[some] = mixed(hashes[some] ^ mixed(eights[at] << unused))
        more = left > 8
        at, left, some = at[more] + 8, left[more] - 8, some[more]
    return hashes


class Words:
    """The words of several texts, with the piece and the language (a number in ``names``) of each."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words, self.pieces, text_of = split_words(texts.to_pylist())
        langs = langs.dictionary_encode()
        self.names, self.langs = langs.dictionary, langs.indices.to_numpy()[text_of]

    def phrase_hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each length up to ``longest``, where phrases of that length start, and their hashes."""
        words = word_hashes(self.words)
        hashes = word_hashes(self.names)[self.langs]
        for length in range(1, longest + 1):
            after, starts = length - 1, max(len(words) - length + 1, 0)
            hashes = mixed(hashes[:starts] + words[after:])
            at = np.flatnonzero(self.pieces[after:] == self.pieces[:starts])
            yield length, at, hashes[at]

    def counts(self, longest: int, table: np.ndarray) -> pa.Table:
        """How often each word, and each longer phrase with a bit in ``table``, occurs.

        How many words a language has in all is the row with a null phrase.
        """
        totals = np.bincount(self.langs, minlength=len(self.names))
        counts = [_counts(self.names, 1, pa.nulls(len(self.names), pa.string()), totals)]
        _, words = numbered(self.words)
        codes = self.langs.astype(np.int64)  # which phrase, one word shorter, starts at each word; -1 for rare ones
        for length, at, hashes in self.phrase_hashes(longest):
            if length > 1:
                bits = hashes >> np.uint64(64 - TABLE_BITS)
                at = at[(table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
            at = at[codes[at] >= 0]
            first, found = numbered(codes[at] * len(words) + words[at + length - 1])
            codes = np.full(len(words), -1)
            codes[at] = found
            first = at[first]
            parts = [self.words.take(pa.array(first + place)) for place in range(length)]
            phrases = pc.binary_join_element_wise(*parts, " ")
            counts.append(_counts(self.names.take(pa.array(self.langs[first])), length, phrases, np.bincount(found, minlength=len(first))))
        return pa.concat_tables(counts)


def _counts(langs: pa.Array, length: int, phrases: pa.Array, n: np.ndarray) -> pa.Table:
    return pa.table({"lang": langs, "length": pa.array(np.full(len(n), length, np.int32)), "phrase": phrases, "n": n.astype(np.int64)})


def _in_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            some = batch.slice(start, end - start)
            yield Words(some.column("text"), some.column("lang"))


def _range_bits() -> int:
    return min(RANGE_BITS, TABLE_BITS - 3)  # a range has whole bytes of the table


def _frequent_hashes(texts: DataFrame, least: int, longest: int) -> Broadcast:
    """A table of bits in which the hash of each phrase of two words or more with ``n >= least`` sets one."""
    range_bits = _range_bits()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = np.arange(2**range_bits)
        for hashes in (found for words in _in_texts(batches) for length, _, found in words.phrase_hashes(longest) if length > 1):
            hashes.sort()
            # More than ``least`` of one hash would change nothing.
            hashes = hashes[np.append(np.ones(min(least, len(hashes)), bool), hashes[least:] != hashes[:-least])]
            ends = np.searchsorted(hashes >> np.uint64(64 - range_bits), ranges, "right")
            rest = (hashes << np.uint64(range_bits) >> np.uint64(32)).astype(np.uint32)
            offsets = np.append(0, ends * 4).astype(np.int32)
            blocks = pa.BinaryArray.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(offsets), pa.py_buffer(rest)])
            yield pa.RecordBatch.from_pydict({"range": pa.array(ranges, pa.int32()), "hashes": blocks})

    def bits(blocks: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(block.as_buffer(), np.uint32) for block in blocks.column("hashes")])
        hashes.sort()
        often = hashes[least - 1 :][hashes[least - 1 :] == hashes[: max(len(hashes) - least + 1, 0)]]
        found = np.zeros(2 ** (TABLE_BITS - range_bits), bool)
        found[often >> np.uint32(32 - TABLE_BITS + range_bits)] = True
        return pa.table({"range": blocks.column("range")[:1], "bits": [np.packbits(found, bitorder="little").tobytes()]})

    blocks = texts.mapInArrow(packed, "range int, hashes binary")
    found = blocks.groupBy("range").applyInArrow(bits, "range int, bits binary").toArrow()
    table = np.zeros((2**range_bits, 2 ** (TABLE_BITS - range_bits - 3)), np.uint8)
    for number, part in zip(found.column("range").to_pylist(), found.column("bits").to_pylist()):
        table[number] = np.frombuffer(part, np.uint8)
    return share(texts.sparkSession, table.reshape(-1))


def _summed(texts: Iterator[Words], longest: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counts of all texts; those of about ``WORDS`` words are added up."""
    held, size = [], 0

    def total() -> list[pa.RecordBatch]:
        keys = ["lang", "length", "phrase"]
        return pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).to_batches()

    for some in texts:
        held.append(some.counts(longest, table))
        size += len(some.words)
        if size >= WORDS:
            yield from total()
            held, size = [], 0
    if held:
        yield from total()


def frequent_phrases(docs: DataFrame, least: int, longest: int, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``length`` and ``n`` of all phrases of up to ``longest`` words with ``n >= least``.

    How many words a language has in all is the row with a null phrase.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "phrases")
    lang, text = F.coalesce(F.col(lang_column), F.lit(UNKNOWN)), F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(lang.alias("lang"), text.alias("text"))
    table = _frequent_hashes(texts, least, longest)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed(_in_texts(batches), longest, table.value)

    found = texts.mapInArrow(counts, "lang string, length int, phrase string, n long")
    frequent = found.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | F.isnull("phrase"))
    frequent.write.parquet(f"{folder}/frequent")
    return spark.read.parquet(f"{folder}/frequent")


def collocations(
    docs: DataFrame,
    least: int = 10,
    longest: int = 3,
    covered_percent: int = 50,
    best: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The ``best`` phrases of each language, by how much more often their words occur together than apart.

    Letters A-Z count as lower case. A phrase lies within a piece of text, which
    ends at ``.,;:!?`` and at line breaks; its words are parted by spaces and
    tabs. A null text is empty and a null language is ``und``.

    ``a`` is how often a phrase of 2 to ``longest`` words occurs, at least
    ``least`` times. Cut in two, its parts occur ``l`` and ``r`` times. The
    score is ``1,000,000 a^2 / (l r)``, rounded down, for the cut where it is
    lowest (the first such cut). A phrase goes if one of the longer phrases that
    hold it occurs at least ``covered_percent`` as often. ``n`` is the number of
    words of the language.
    """
    frequent = frequent_phrases(docs, least, longest, text_column, lang_column)
    key = F.struct("lang", "phrase").alias("key")
    parts = frequent.filter("phrase is not null").select(key, "n")
    phrases = frequent.filter("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start: Column | int, length: Column) -> Column:
        return F.struct("lang", F.concat_ws(" ", F.slice("words", start, length)).alias("phrase"))

    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, k).alias("key"), part(k + 1, F.col("length") - k).alias("rest"))
    cuts = join_unique(cuts, parts, "key", "n").withColumnRenamed("n", "l").withColumn("key", F.col("rest"))
    cuts = join_unique(cuts.drop("rest").checkpoint(), parts, "key", "n").withColumnRenamed("n", "r")
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000), l * r)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    within = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("length") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: part(start, size)),
        )
    )
    longer = phrases.filter("length > 2").select("a", F.explode(within).alias("key")).groupBy("key").agg(F.max("a").alias("longer"))
    kept = scored.withColumn("key", key).join(longer, "key", "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # Ranked in parts first, so that a language's last ranking has a bounded number of rows.
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order))
    kept = kept.withColumn("rank", part_rank).filter(F.col("rank") <= best)
    words = frequent.filter("phrase is null").select("lang", "n")
    return (
        kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best).join(words, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
