"""Quality rules judged for whole hosts.

A document's own statistics say whether it breaks a rule. How often a host's
documents do says more, but a host with three documents proves little: its
failure rates are drawn towards the rate of all hosts by a beta prior fitted to
the spread between hosts. Documents of hosts whose rate stays too high are
rejected together. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.tables import BLANK_RUN, read_table
from balancete.plans.workspace import checkpoint_root

WINDOW = 8  # words; a window found twice or more in a text is a repeat

# A document breaks a rule when its SQL condition holds.
HOST_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
}


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (the input row without its text) and the text's counts.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` are
    the words inside eight-word windows that occur twice or more, the first
    occurrence included. A null text has no words and no lines.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = [name for name in docs.columns if name != text_column]
    counted = docs.select(
        F.struct(*others).alias("row"),
        F.array_remove(F.split(text, BLANK_RUN), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    ).select(
        "row",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    starts = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1)).otherwise(
        F.array().cast("array<int>")
    )
    windows = counted.withColumn(
        "windows", F.transform(starts, lambda start: F.xxhash64(F.slice("hashes", start, WINDOW)))
    )
    # Few texts repeat a window; only theirs are sorted, to bring equal ones together.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = windows.withColumn(
        "windows",
        F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("at"))))),
    )

    def like(other: Column, window: Column) -> Column:
        return F.coalesce(other["w"] == window["w"], F.lit(False))

    found = F.filter(
        "windows",
        lambda window, i: like(F.get("windows", i - 1), window) | like(F.get("windows", i + 1), window),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(found, lambda window: window["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct(
            (so_far["words"] + at + WINDOW - F.greatest(at, so_far["end"])).alias("words"), (at + WINDOW).alias("end")
        ),
        lambda result: result["words"],
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes", "windows")


def host_failure_rates(documents: DataFrame, host: Column, rules: dict[str, str]) -> DataFrame:
    """``host``, its number of ``documents`` and the shrunk failure rate of each rule.

    The prior is a beta distribution whose mean is the failure rate of all
    documents and whose strength follows from how much more hosts differ than
    chance explains (moments of the beta-binomial distribution). Rows without
    a host count for no host.
    """
    hosts = (
        documents.withColumn("host", host).filter("host is not null").groupBy("host")
        .agg(F.count("*").alias("documents"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()])
    )
    sums = [F.count("*").alias("hosts"), F.sum("documents").alias("n"), F.sum(F.col("documents") ** 2).alias("n2")]
    for name in rules:
        sums += [F.sum(name).alias(name), F.sum(F.col(name) ** 2 / F.col("documents")).alias(f"{name}_squares")]
    total = hosts.agg(*sums).first()
    rates = []
    for name in rules:
        mean = (total[name] or 0) / (total["n"] or 1)
        strength = _prior_strength(total, name, mean)
        rates.append(((F.col(name) + mean * strength) / (F.col("documents") + strength)).alias(name))
    return hosts.select("host", "documents", *rates)


def _prior_strength(total, rule: str, mean: float) -> float:
    """The number of documents that the prior weighs as much as."""
    if total["hosts"] < 2 or not 0 < mean < 1:
        return 1.0
    chance = total["hosts"] - 1
    spread = (total[f"{rule}_squares"] - total[rule] ** 2 / total["n"]) / (mean * (1 - mean))
    correlation = (spread - chance) / max(total["n"] - total["n2"] / total["n"] - chance, 1e-9)
    return 1 / min(max(correlation, 1e-4), 0.99) - 1


def judge_by_host(
    docs: DataFrame, host_column: str = "source", text_column: str = "text", highest_rate: float = 0.5
) -> DataFrame:
    """The columns of :func:`text_statistics`, ``base_failed``, ``host_failed`` and ``kept``.

    A document falls by its own statistics (too short or too repetitive) or
    because one of its host's shrunk failure rates exceeds ``highest_rate``.
    Rows without a host are judged by their own statistics alone.
    """
    checkpoint_root(docs.sparkSession)
    measured = text_statistics(docs, text_column).checkpoint()
    rates = host_failure_rates(measured, F.col(f"row.{host_column}"), HOST_RULES)
    too_high = reduce(lambda a, b: a | b, [F.col(name) > highest_rate for name in HOST_RULES])
    verdicts = rates.select("host", too_high.alias("host_failed"))
    base_failed = F.expr(HOST_RULES["too_short"]) | F.expr(HOST_RULES["repetitive"])
    return (
        measured.join(verdicts, F.col(f"row.{host_column}") == F.col("host"), "left")
        .withColumns({"host_failed": F.coalesce("host_failed", F.lit(False)), "base_failed": base_failed})
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
        .drop("host")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document, hosts being its sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return judge_by_host(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
