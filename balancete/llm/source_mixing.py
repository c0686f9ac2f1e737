"""Document rates that bring a corpus to target weights of its domains.

Which domain a document belongs to is only known for some. A classifier
learned from those gives every document a probability for each domain, and a
document counts for all domains in that proportion. The rates (how often each
document is to be taken, never negative) are fitted so that the expected
tokens of every domain match its target. Everything runs as DataFrame
expressions; between steps only one number for each domain reaches the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.tables import BLANK_RUN, read_table
from balancete.plans.workspace import checkpoint_root

TELLING_WORDS = 1000  # that the classifier knows
LEAST_DOCUMENTS = 8  # with a word, for it to count
LEAST_WEIGHT = 1.0  # of a word for some domain: it makes it over 2.7 times as likely
BUCKETS = 2**16  # of the index that finds them


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def _features(words: Column, text: Column) -> Column:
    """Hashes of a text's words, and of its share of symbols and of capitals as two words more."""
    size = F.greatest(F.size(words), F.lit(1))
    symbols = F.least(F.ceil(4 * F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) / size), F.lit(6))
    capitals = F.least(F.ceil(2 * F.regexp_count(text, F.lit("[A-Z]{2}")) / size), F.lit(4))
    shares = F.array(F.xxhash64(F.lit("symbols"), symbols), F.xxhash64(F.lit("capitals"), capitals))
    return F.concat(F.transform(words, lambda word: F.xxhash64(word)), shares)


def _constant(values: list, kind: str) -> Column:
    """A long array as one constant of the plan (an array of literals would be one expression for each)."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


class DomainClassifier:
    """Naive Bayes over the words that tell the domains apart best, their absence included.

    ``seen`` counts the documents of each domain with a word, by its hash. A
    word in few documents weighs little, as ``caution`` more documents that
    follow the average are credited to it. Words that speak for no domain are
    left out: long texts hold so many of them that they would decide.
    """

    def __init__(self, documents: dict[str, int], seen: dict[int, dict[str, int]], caution: float = 2.0):
        self.domains = sorted(documents)
        total = sum(documents.values())
        share = {d: documents[d] / total for d in self.domains}
        self.prior = [log(share[d]) for d in self.domains]
        telling = []
        for word, counts in seen.items():
            n = sum(counts.values()) + caution
            weights = [log((counts.get(d, 0) + caution * share[d]) / (n * share[d])) for d in self.domains]
            if max(weights) >= LEAST_WEIGHT:
                telling.append((-n * max(weights), word, weights))
        self.hashes, self.weights, self.index = [0], [[0.0] * len(self.domains)], [0] * BUCKETS
        for _, word, weights in sorted(telling):
            if not self.index[word % BUCKETS] and len(self.hashes) <= TELLING_WORDS:
                self.index[word % BUCKETS] = len(self.hashes)
                self.hashes.append(word)
                everywhere = sum(seen[word].values()) / total
                chances = [min(everywhere * exp(weight), 0.95) for weight in weights]
                self.prior = [so_far + log(1 - chance) for so_far, chance in zip(self.prior, chances)]
                self.weights.append([log(chance / (1 - chance)) for chance in chances])

    def posteriors(self, features: Column) -> Column:
        """An array with the probability of each domain, in the order of ``domains``."""
        index, hashes = _constant(self.index, "int"), _constant(self.hashes, "bigint")
        columns = [_constant([f"{row[i]:.4f}" for row in self.weights], "double") for i in range(len(self.domains))]

        def place(word: Column) -> Column:
            return F.get(index, F.pmod(word, F.lit(BUCKETS)).cast("int"))

        known = F.transform(F.filter(features, lambda word: F.get(hashes, place(word)) == word), place)
        start = F.struct(*[F.lit(prior).alias(f"d{i}") for i, prior in enumerate(self.prior)])

        def add(so_far: Column, word: Column) -> Column:
            return F.struct(*[(so_far[f"d{i}"] + F.get(column, word)).alias(f"d{i}") for i, column in enumerate(columns)])

        def shares(score: Column) -> Column:
            scores = [score[f"d{i}"] for i in range(len(columns))]
            return F.array(*[1 / sum((F.exp(F.least(other - own, F.lit(700.0))) for other in scores), F.lit(0.0)) for own in scores])

        return F.aggregate(F.array_distinct(known), start, add, shares)


def learn_domains(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", labelled_documents: int = 20_000
) -> DomainClassifier:
    """Learns from about ``labelled_documents`` rows of ``labels`` (``id_column``, ``domain``) at most.

    Of texts with the same words and domain one is used. Otherwise the rare
    words of a text with many copies would seem to tell its domain. The whole
    text counts, as different documents may well start with the same banner.
    """
    known = labels.select(F.col(id_column).alias("id"), "domain").dropna().dropDuplicates(["id"])
    share = labelled_documents / max(known.count(), 1)
    sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    domains = sorted(row.domain for row in sample.select("domain").distinct().collect())
    if not domains:
        return DomainClassifier({}, {})
    text = F.coalesce(F.col(text_column), F.lit(""))
    least = F.when(F.col("word") == 0, 1).otherwise(LEAST_DOCUMENTS)
    every = F.lit(0).cast("long")  # stands for a word that all documents have
    words = (
        docs.select(F.col(id_column).alias("id"), text.alias("text"))
        .join(F.broadcast(sample), "id")
        .withColumn("content", F.sha2(F.lower(F.array_join(_words(F.col("text")), " ")), 256))
        .dropDuplicates(["domain", "content"])
        .select("domain", F.explode(F.array_distinct(F.concat(F.array(every), _features(_words(F.col("text")), F.col("text"))))).alias("word"))
        .groupBy("word").agg(*[F.count_if(F.col("domain") == d).alias(f"d{i}") for i, d in enumerate(domains)])
    )
    counts = {
        row.word: {d: row[f"d{i}"] for i, d in enumerate(domains) if row[f"d{i}"]}
        for row in words.filter(sum((F.col(f"d{i}") for i in range(len(domains))), F.lit(0)) >= least).collect()
    }
    return DomainClassifier(counts.pop(0, {}), counts)


def _rate(steps: list[list[float]], highest_rate: float) -> Column:
    """The rate after the given gradient steps, each brought back between zero and the highest; it starts at 1."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.get("posteriors", F.lit(i)) * g for i, g in enumerate(step)), F.lit(0.0))
        rate = F.least(F.greatest(rate - change, F.lit(0.0)), F.lit(highest_rate))
    return rate


def fit_rates(
    measured: DataFrame,
    domains: list[str],
    targets: dict[str, float],
    highest_rate: float = 1.0,
    steps: int = 25,
    tolerance: float = 1e-3,
    at_most: frozenset[str] = frozenset(),
) -> Column:
    """The rate of each row of ``measured`` (``tokens``, ``posteriors``) as an expression.

    Minimises the squared distance between the expected tokens of each domain
    and its target, weighed by the domain's size. The whole is as large as it can
    be without repeating documents, and no rate exceeds ``highest_rate``. Each step of the projected gradient is
    one pass that sums one number for each domain.

    The target of a domain in ``at_most`` is an upper bound: a domain with less
    stays as it is and does not make the whole smaller.
    """

    def expected(rate: Column) -> list[float]:
        sums = [F.sum(F.col("tokens") * rate * F.get("posteriors", F.lit(i))).alias(f"d{i}") for i in range(len(domains))]
        return [value or 0.0 for value in measured.agg(*sums).first()]

    if not domains:
        return F.lit(1.0)
    weights = [targets.get(domain, 0.0) for domain in domains]
    have = expected(F.lit(1.0))
    sizes = {domain: h / w for domain, h, w in zip(domains, have, weights) if w > 0}
    whole = min((size for domain, size in sizes.items() if domain not in at_most), default=min(sizes.values(), default=0.0))
    if whole <= 0:
        return F.lit(1.0)  # a target without documents can't be met by any rates
    goals = [min(h, w * whole) if domain in at_most else w * whole for domain, h, w in zip(domains, have, weights)]
    taken: list[list[float]] = []
    now = have
    for _ in range(steps):
        miss = [n - goal for n, goal in zip(now, goals)]
        if max(map(abs, miss)) <= tolerance * whole:
            break
        taken.append([m / h if h else 0.0 for m, h in zip(miss, have)])
        now = expected(_rate(taken, highest_rate))
    return _rate(taken, highest_rate)


def mix_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: dict[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    highest_rate: float = 1.0,
    at_most: frozenset[str] = frozenset(),
) -> tuple[DataFrame, list[str]]:
    """``row`` (the input row without its text), ``tokens``, ``posteriors``, ``rate`` and ``copies``; and the domains.

    Tokens are words between white space. ``copies`` is the rate as a whole
    number, whose fraction is decided by a hash of the identifier. Rates are
    rounded to hundredths, so what the fit leaves open drops no document.
    A null or empty text has no tokens and takes the rate of its posteriors.
    Targets of domains in ``at_most`` are upper bounds.
    """
    checkpoint_root(docs.sparkSession)
    model = learn_domains(docs, labels, id_column, text_column)
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = [name for name in docs.columns if name != text_column]
    rows = docs.select(F.struct(*others).alias("row"), text.alias("text"), _words(text).alias("words"))
    measured = rows.select("row", F.size("words").alias("tokens"), _features(F.col("words"), F.col("text")).alias("features"))
    posteriors = model.posteriors(F.col("features")) if model.domains else F.array().cast("array<double>")
    measured = measured.select("row", "tokens", posteriors.alias("posteriors")).checkpoint()
    rate = F.round(fit_rates(measured, model.domains, targets, highest_rate, at_most=at_most), 2)
    draw = F.pmod(F.xxhash64(F.lit("copies"), f"row.{id_column}"), F.lit(1_000_000)) / 1_000_000
    return measured.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int")), model.domains


def take_copies(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_documents` says; rows that share an identifier follow the highest."""
    copies = mixed.filter("copies > 0").groupBy(F.struct(f"row.{id_column}").alias("key")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_column)).alias("key"))
    repeated = rows.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("row.*")


# The mixture for training: mostly good text, little of poor quality, nothing toxic.
QUALITY_TARGETS = {"good": 0.97, "poor": 0.03, "toxic": 0.0}
QUALITY_LIMITS = frozenset({"poor"})  # a corpus with less poor text than its target loses no good text for it


def quality_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document; toxic text is toxic however well written."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain probabilities and the rate at which the training mixture takes it."""
    labels = quality_domains(read_table(spark, folder, "labels"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    mixed, domains = mix_documents(docs, labels, QUALITY_TARGETS, at_most=QUALITY_LIMITS)
    probabilities = [F.get("posteriors", F.lit(i)).alias(f"p_{domain}") for i, domain in enumerate(domains)]
    return mixed.select("row.doc_id", "tokens", *probabilities, "rate", "copies")
