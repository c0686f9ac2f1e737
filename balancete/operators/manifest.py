"""File manifests from listing links: periods, newest archives, pending downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.periods import listed_archive_quarter, listed_archive_year
from balancete.sources.listings import url_host

# How many year folders, and then how many files, each site keeps.
NEWEST_YEARS = 3
NEWEST_FILES = 3

MANIFEST_COLUMNS = ("host", "year", "quarter", "filename", "url")


def manifest_periods(links: DataFrame) -> DataFrame:
    """Archive links with year and quarter from the file name; unknown names are dropped."""
    archives = links.filter(F.col("kind") == "archive")
    return archives.select(
        "page_id",
        "position",
        listed_archive_year(F.col("name")).alias("year"),
        listed_archive_quarter(F.col("name")).alias("quarter"),
        F.col("name").alias("filename"),
        "url",
        "page_url",
    ).filter(F.col("year").isNotNull())


def year_folders(links: DataFrame, newest: int = NEWEST_YEARS) -> DataFrame:
    """Per host, the folder URLs of its ``newest`` greatest four-digit years.

    Year folders are directory links on root (depth 0) pages.
    """
    folders = (
        links.filter(
            (F.col("depth") == 0)
            & (F.col("kind") == "directory")
            & F.col("name").rlike(r"^[0-9]{4}$")
        )
        .select(
            url_host(F.col("page_url")).alias("host"),
            F.col("name").cast("int").alias("folder_year"),
            F.col("url").alias("folder_url"),
        )
        .distinct()
    )
    rank = F.dense_rank().over(Window.partitionBy("host").orderBy(F.desc("folder_year")))
    return folders.withColumn("_rank", rank).filter(F.col("_rank") <= newest).drop("_rank")


def latest_files(
    links: DataFrame, newest_years: int = NEWEST_YEARS, newest_files: int = NEWEST_FILES
) -> DataFrame:
    """Per host: archives under its newest year folders, then its latest files.

    Files are ordered by (year, quarter); among equal periods a greater
    (page id, position) is later. A URL listed more than once counts once, at
    its greatest (page id, position). The per-host top-k windows are filtered
    by rank, which Spark plans as a group limit applied before the shuffle.
    """
    periods = manifest_periods(links).withColumn("host", url_host(F.col("page_url")))
    folders = year_folders(links, newest_years)
    candidates = periods.join(
        folders.select("host", "folder_url"),
        (periods["host"] == folders["host"]) & periods["url"].startswith(folders["folder_url"]),
        "left_semi",
    )
    latest_listing = candidates.groupBy("host", "url").agg(
        F.max_by(
            F.struct("year", "quarter", "filename"), F.struct("page_id", "position")
        ).alias("_v"),
        F.max(F.struct("page_id", "position")).alias("_at"),
    )
    flat = latest_listing.select(
        "host",
        "url",
        F.col("_v.year").alias("year"),
        F.col("_v.quarter").alias("quarter"),
        F.col("_v.filename").alias("filename"),
        F.col("_at.page_id").alias("page_id"),
        F.col("_at.position").alias("position"),
    )
    order = Window.partitionBy("host").orderBy(
        F.desc("year"), F.desc("quarter"), F.desc("page_id"), F.desc("position")
    )
    return (
        flat.withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") <= newest_files)
        .select(*MANIFEST_COLUMNS)
    )


def pending_files(latest: DataFrame, landed: DataFrame) -> DataFrame:
    """Latest files whose name matches no landed file name exactly (case matters)."""
    landed_names = landed.select("filename").distinct()
    return latest.join(landed_names, "filename", "left_anti").select(*MANIFEST_COLUMNS)
