"""What a crawl that follows folder links can reach, from the pages fetched so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.plans.workspace import checkpoint_root

KIND_ARCHIVE, KIND_FOLDER, KIND_UNFETCHED, KIND_ORPHAN = "archive", "folder", "unfetched", "orphan"


def reachable(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Each URL once, with its kind and the fewest links from any root page to it.

    The crawl starts at the pages of depth 0 and follows directory links to the
    pages of exactly that URL. Each round joins only the pages first reached in the
    round before with their links, so loops end and every page is expanded once.
    ``links`` are the listing links of ``pages`` at any depth.
    """
    checkpoint_root(pages.sparkSession)
    folders = links.filter("kind = 'directory'").select(F.col("page_url").alias("url"), F.col("url").alias("target")).distinct().checkpoint()
    fetched = pages.select("url").distinct().checkpoint()
    frontier = pages.filter("depth = 0").select("url", F.lit(0).alias("hops")).distinct().checkpoint()
    reached = frontier
    while not frontier.isEmpty():
        targets = frontier.join(folders, "url").select(F.col("target").alias("url"), F.col("hops") + 1).toDF("url", "hops").distinct()
        frontier = targets.join(reached, "url", "left_anti").checkpoint()
        reached = reached.union(frontier).checkpoint()
    own = fetched.join(reached, "url", "left").select(
        "url", F.when(F.col("hops").isNull(), KIND_ORPHAN).otherwise(KIND_FOLDER).alias("kind"), "hops"
    )
    unfetched = reached.join(fetched, "url", "left_anti").select("url", F.lit(KIND_UNFETCHED).alias("kind"), "hops")
    archives = links.filter("kind = 'archive'").select(F.col("page_url").alias("page"), "url").distinct()
    archives = archives.join(reached.toDF("page", "hops"), "page").groupBy("url").agg(F.min("hops") + 1)
    return own.union(unfetched).union(archives.toDF("url", "hops").select("url", F.lit(KIND_ARCHIVE), "hops"))
