from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from balancete.llm.source_mixing import QUALITY_LIMITS, QUALITY_TARGETS, fit_rates, mix_documents, quality_domains, take_copies
from balancete.llm.tables import read_table


def test_rates_meet_the_targets(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(600):
        shares = [draw.random() ** 4 for _ in range(3)]
        rows.append((draw.randrange(1, 900), [s / sum(shares) for s in shares]))
    measured = spark.createDataFrame(rows, "tokens int, posteriors array<double>")
    rate = fit_rates(measured, ["a", "b", "c"], {"a": 0.5, "b": 0.3, "c": 0.2}, highest_rate=3.0, steps=60)
    rates = [r.rate for r in measured.select(rate.alias("rate")).collect()]
    assert 0 <= min(rates) and max(rates) <= 3
    got = [sum(r * tokens * shares[d] for r, (tokens, shares) in zip(rates, rows)) for d in range(3)]
    assert [round(g / sum(got), 2) for g in got] == [0.5, 0.3, 0.2]


@pytest.fixture(scope="module")
def corpus(documents):
    """Made-up texts: a third with an odd word that marks them as poor, the others good."""
    draw = random.Random(1)
    rows = []
    for i in range(600):
        words = [f"w{draw.randrange(400)}" for _ in range(40)]
        rows.append((i, " ".join(words + ["zzz"] * (i % 3 == 0))))
    return documents(rows), rows


def test_poor_text_is_thinned_and_good_text_stays(spark, corpus):
    docs, rows = corpus
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 600, 2)], "doc_id long, quality int, toxic int")
    mixed, domains = mix_documents(docs, quality_domains(labels), {"good": 0.9, "poor": 0.1})
    found = {r.row.doc_id: r for r in mixed.collect()}
    assert domains == ["good", "poor"] and len(found) == 600
    assert sum(found[i].copies for i in found if i % 3) >= 395
    assert 0.1 < sum(found[i].copies for i in found if i % 3 == 0) / 200 < 0.35
    taken = take_copies(docs, mixed)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in found.values())


def test_a_clean_corpus_stays_whole(spark, documents):
    """Made-up texts of which one in 200 is poor and one in 20 toxic, each marked by an odd word."""
    draw = random.Random(2)
    kinds = ["poor" if i % 200 == 0 else "toxic" if i % 20 == 1 else "good" for i in range(2000)]
    marks = {"poor": ["zzz"], "toxic": ["xxx"], "good": []}
    docs = documents([(i, " ".join([f"w{draw.randrange(400)}" for _ in range(40)] + marks[k])) for i, k in enumerate(kinds)])
    labels = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, domain string")
    mixed, _ = mix_documents(docs, labels, QUALITY_TARGETS, at_most=QUALITY_LIMITS)
    kept = {k: 0 for k in marks}
    for row in mixed.collect():
        kept[kinds[row.row.doc_id]] += row.copies
    assert kept["good"] >= 0.99 * kinds.count("good") and kept["poor"] >= 8 and kept["toxic"] <= 10


def test_a_common_banner_hides_no_labelled_text(spark, corpus, documents):
    _, rows = corpus
    docs = documents([(i, "Welcome to the archive of all pages. " + text) for i, text in rows])
    labels = spark.createDataFrame([(i, "good" if i % 3 else "toxic") for i in range(0, 600, 2)], "doc_id long, domain string")
    mixed, _ = mix_documents(docs, labels, QUALITY_TARGETS, at_most=QUALITY_LIMITS)
    copies = {r.row.doc_id: r.copies for r in mixed.collect()}
    assert sum(copies[i] for i in copies if i % 3) >= 395 and sum(copies[i] for i in copies if i % 3 == 0) <= 5


def test_odd_rows_and_no_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = documents([(1, None), (1, "a b"), (None, ""), (4, "word " * 30_000)]).withColumnRenamed("n_chars", "rate")
    mixed, domains = mix_documents(rows, quality_domains(none), QUALITY_TARGETS)
    assert domains == [] and sorted(r.tokens for r in mixed.collect()) == [0, 0, 2, 30_000]
    assert take_copies(rows, mixed).count() == 4
    some = spark.createDataFrame([(1, 1, None), (None, 1, 1), (4, None, 1)], "doc_id long, quality int, toxic int")
    assert mix_documents(rows, quality_domains(some), QUALITY_TARGETS)[0].count() == 4
    assert mix_documents(documents([]), quality_domains(some), QUALITY_TARGETS)[0].count() == 0


def test_held_out_labels(spark, data_dir):
    """Three quarters of the labels predict the rest: toxic text mostly goes, good text stays."""
    folder = f"{data_dir}/sf0.1"
    labels = quality_domains(read_table(spark, folder, "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    mixed, _ = mix_documents(read_table(spark, folder, "documents"), labels.filter(~held), QUALITY_TARGETS)
    known = mixed.select("row.doc_id", "copies").join(labels.filter(held), "doc_id")
    kept = {r.domain: r.kept for r in known.groupBy("domain").agg(F.avg("copies").alias("kept")).collect()}
    assert kept["good"] > 0.98 and kept["toxic"] < 0.2 and kept["poor"] < 0.9
