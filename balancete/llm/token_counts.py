"""Token counts of whole texts under a sentencepiece BPE vocabulary.

Most words of a text are a single token. Which vocabulary strings encode alone
as one token is worked out once, before any text is read; those words are then
counted by lookup and only the others go through the merges.

Counting word by word is exact because no piece of the vocabulary holds a
space after another character, so no merge can cross from one word into the
spaces before the next. The constructor checks that.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.tables import read_table, share
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

SPACE = "▁"  # how pieces write a space
LONGEST_REMEMBERED = 32  # characters; in text without spaces a word can be a whole paragraph


class WordTokenCounter:
    """Counts tokens as ``encode`` gives them, without begin and end tokens."""

    def __init__(self, model: bytes, remembered_words: int = 400_000):
        self.model = model
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that span words")
        if self.processor.encode("a  b ", out_type=str) == self.processor.encode("a b", out_type=str):
            raise ValueError("the vocabulary's normaliser drops spaces")
        # A word stands for itself and the one space before it.
        words = [p[1:] for p in pieces if p.startswith(SPACE) and SPACE not in p[1:]]
        encoded = self.processor.encode(words, num_threads=1)
        self.single_tokens = {word: 1 for word, ids in zip(words, encoded) if len(ids) == 1}
        self.single_tokens[""] = 1  # a space with nothing after it
        self.remembered_words = remembered_words
        self.known = dict(self.single_tokens)

    def __reduce__(self):
        return WordTokenCounter, (self.model, self.remembered_words)

    def words(self, text: str) -> list[str]:
        """The text cut before each run of spaces, without the first space of the run."""
        if "  " not in text and SPACE not in text and not text.startswith(" "):
            return text.split(" ")
        return [run[1:] for run in re.findall(" +[^ ]*", " " + text.replace(SPACE, " "))]

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > self.remembered_words:
            self.known = dict(self.single_tokens)
        counts = []
        for text in texts:
            if not text:
                counts.append(0)
                continue
            words = self.words(text)
            rest = [word for word in set(words) if word not in self.known]
            long = {}
            for word, ids in zip(rest, self.processor.encode(rest, num_threads=1) if rest else []):
                (self.known if len(word) <= LONGEST_REMEMBERED else long)[word] = len(ids)
            if long:
                counts.append(sum(long[word] if word in long else self.known[word] for word in words))
            else:
                counts.append(sum(map(self.known.__getitem__, words)))
        return counts


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text (null and empty: 0).

    The model file is read once here and shipped to the executors.
    """
    with open(model_path, "rb") as file:
        # A worker keeps a broadcast object, and with it the words it remembers, between its tasks.
        shared = share(docs.sparkSession, WordTokenCounter(file.read()))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.count(texts.tolist()), dtype="int64")

    return docs.withColumn(output, tokens(F.coalesce(F.col(text_column), F.lit(""))))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None, token_limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``token_limit``."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, model_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > token_limit).alias("over_limit"),
    )
