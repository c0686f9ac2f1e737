"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.tables import join_unique
from balancete.plans.workspace import checkpoint_root
from balancete.worker_code import ship_by_value

ship_by_value(__name__)


def smallest_tied(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member that a chain of ties ``left``-``right`` leads each of ``size`` members to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _both(rows: DataFrame, first: tuple[str, str], second: tuple[str, str], names: list[str]) -> DataFrame:
    """Two pairs of columns of each row, as rows of their own; unlike a union it keeps the number of tasks."""
    pairs = F.array(*[F.struct(*[F.col(column).alias(name) for column, name in zip(pair, names)]) for pair in (first, second)])
    return rows.select(F.inline(pairs))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the undirected edges ``a``, ``b``.

    The root is the smallest node of the component. Each round first links the
    larger neighbours of every node to its smallest one, then the smaller ones
    (large star, small star), until every node hangs on its root. Minima are
    aggregated before the shuffle, and those of nodes with very many larger
    neighbours are broadcast. Edges that tie the members of a group to its
    smallest node give no node many smaller neighbours.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root")
    links = links.distinct().checkpoint()
    state = None
    while True:
        ways = _both(links, ("node", "root"), ("root", "node"), ["node", "other"])
        lowest = ways.groupBy("node").agg(F.least("node", F.min("other")).alias("low"), F.count("*").alias("ties"))
        large = join_unique(ways.filter("other > node"), lowest, "node", "ties")
        large = large.select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        small = large.join(large.groupBy("node").agg(F.min("other").alias("root")), "node")
        links = _both(small, ("node", "root"), ("other", "root"), ["node", "root"]).filter("node != root").distinct().checkpoint()
        new = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if new == state:
            roots = links.select("root").distinct()
            return links.union(roots.select("root", "root"))
        state = new
