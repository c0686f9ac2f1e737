"""How rows are spread: broadcasts backed by a proven row bound, and rows dealt by key.

A join side is broadcast only when an upper bound on its rows is known and
small, for example a table derived from the operator registry, which has at
most as many keys as the registry has rows. Beyond the bound the side is left
to the planner: a shuffled join whose skewed partitions adaptive execution
splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a registry-sized table that are still cheap to ship to every executor.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(
    side: DataFrame, upper_bound_rows: int | None, limit: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``broadcast(side)`` if ``upper_bound_rows`` is known and within ``limit``."""
    if upper_bound_rows is not None and upper_bound_rows <= limit:
        return F.broadcast(side)
    return side


# Rows that a task of :func:`dealt` groups; ledger lines of that number take about 200 MB.
DEALT_ROWS = 500_000


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into parts of about :data:`DEALT_ROWS`, and no fewer than the session's.

    The number is given, as adaptive execution would merge parts by their compressed
    size, and a task that groups wide rows would then need many times that memory. It
    follows the number of rows, so that a task's memory doesn't grow with the table.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-rows.count() // DEALT_ROWS)), *keys)
