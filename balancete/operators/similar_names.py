"""Legal names that differ only in spelling.

Names are compared without accents, case and repeated spaces. Two names within
a few edits of each other share one of their rarest letter triples, since an
edit changes at most three. Names too short for that share what is left of them
after a few deletions. Only names with such a key in common are compared.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from balancete.functions.cnpj import cnpj_digits
from balancete.functions.text import MISSING_TEXT
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

GRAM = 3  # letters


def plain_form(name: str) -> str:
    """The name without combining marks, in upper case and with single spaces."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return " ".join("".join(letters).upper().split())


def grams(form: str, edits: int) -> list[str]:
    """The letter triples of a form, repeats numbered, if any ``edits`` leave at least one of them."""
    if len(form) < GRAM * (edits + 1):
        return []
    seen: Counter = Counter()
    found = []
    for start in range(len(form) - GRAM + 1):
        gram = form[start : start + GRAM]
        seen[gram] += 1
        found.append(f"{gram}{seen[gram]}")
    return found


def remains(form: str, edits: int) -> list[str]:
    """What is left of a form after up to ``edits`` deletions, if another form within ``edits`` may have no triples."""
    if len(form) >= GRAM * (edits + 1) + edits:
        return []
    kept = (combinations(form, len(form) - gone) for gone in range(min(edits, len(form)) + 1))
    return list({"".join(letters) for some in kept for letters in some})


def similar_names(registry: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different names at most ``max_edits`` insertions, deletions or replacements apart.

    ``cnpjs`` counts the tax IDs on the registry rows of either name, by their
    digits. Names that are empty or ``N/A`` are left out.
    """
    strings = ArrayType(StringType())
    form = F.pandas_udf(lambda names: names.map(plain_form), StringType())
    form_grams = F.pandas_udf(lambda forms: forms.map(lambda text: grams(text, max_edits)), strings)
    form_remains = F.pandas_udf(lambda forms: forms.map(lambda text: remains(text, max_edits)), strings)

    digits = F.nullif(cnpj_digits(F.col("cnpj")), F.lit(""))
    names = registry.filter("razao_social is not null").groupBy(F.col("razao_social").alias("name")).agg(F.collect_set(digits).alias("ids"))
    names = names.withColumn("form", form("name")).filter(~F.col("form").isin("", MISSING_TEXT))
    forms = names.select("form").distinct()

    parts = forms.select("form", F.explode(form_grams("form")).alias("key"))
    counts = parts.groupBy("key").agg(F.count("*").alias("n"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "key"))), 1, GRAM * max_edits + 1)
    rare = parts.join(counts, "key").groupBy("form").agg(rarest.alias("rarest"))
    short = forms.select("form", F.explode(form_remains("form")).alias("key")).withColumn("key", F.concat(F.lit("-"), "key"))
    keys = rare.select("form", F.explode("rarest.key").alias("key")).union(short)

    other = keys.toDF("other", "key")
    near = keys.join(other, "key").filter("form < other and abs(length(form) - length(other)) <= %d" % max_edits)
    near = near.select("form", "other").distinct().withColumn("edits", F.levenshtein("form", "other", max_edits)).filter("edits >= 0")
    near = near.union(forms.select("form", F.col("form").alias("other"), F.lit(0)))
    left, right = names.toDF("left", "left_ids", "form"), names.toDF("right", "right_ids", "other")
    pairs = near.join(left, "form").join(right, "other").filter("form != other or left < right")
    return pairs.select(
        F.least("left", "right").alias("name_a"),
        F.greatest("left", "right").alias("name_b"),
        "edits",
        F.size(F.array_union("left_ids", "right_ids")).cast("long").alias("cnpjs"),
    )
