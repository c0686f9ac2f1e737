"""Directory listing pages: anchors, resolved link URLs and link kinds."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from balancete.worker_code import ship_by_value

# Pages deeper than this below the site root (the root, a year folder and up
# to two levels inside it) are not followed.
MAX_LISTING_DEPTH = 3

# Links that never lead to archives: parent and current folder, sort links,
# and site-absolute paths.
SKIPPED_HREFS = ("../", "./")
SKIPPED_PREFIXES = ("?", "/")


class _Anchors(HTMLParser):
    """Collects the href of every anchor; comments and other attributes don't count."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        named = dict(reversed(attrs)) if tag == "a" else {}  # the first of repeated attributes
        if "href" in named:
            self.hrefs.append(named["href"] or "")


def _hrefs(html: str | None) -> list[str]:
    parser = _Anchors()
    parser.feed(html or "")
    parser.close()
    return parser.hrefs


def _resolve(base: str | None, href: str | None) -> str | None:
    try:
        return None if base is None or href is None else urljoin(base, href)
    except ValueError:  # such as an unclosed bracket in the host
        return None


def url_host(url: Column) -> Column:
    """The host between the slashes, without user and port, whatever characters it holds."""
    place = F.regexp_extract(url, r"(?s)\A.*?://(?:[^/?#\\]*@)?([^/?#\\]*)", 1)
    return F.nullif(F.lower(F.regexp_replace(place, r":[0-9]*(?=\n?\z)", "")), F.lit(""))


ANCHORS = pa.schema(
    [("page_id", pa.int64()), ("page_url", pa.string()), ("depth", pa.int32()), ("position", pa.int32()), ("href", pa.string()), ("url", pa.string())]
)
PAGES_AT_ONCE = 100


def _anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: the anchors of a few pages at a time, so that memory doesn't grow with the batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            rows = [
                (page["page_id"], page["page_url"], page["depth"], position, href, _resolve(page["page_url"], href))
                for page in batch.slice(start, PAGES_AT_ONCE).to_pylist()
                for position, href in enumerate(_hrefs(page["html"]), 1)
            ]
            columns = zip(*rows) if rows else [[]] * len(ANCHORS)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, ANCHORS.types)], schema=ANCHORS)


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor with an href on each page, numbered from 1 in document order.

    ``url`` is the href resolved against the page's URL (RFC 3986); null if it can't be.
    """
    return pages.select("page_id", F.col("url").alias("page_url"), "depth", "html").mapInArrow(_anchors_of, from_arrow_schema(ANCHORS))


def link_kind(href: Column) -> Column:
    """'archive' for ``.zip`` (any case), 'directory' for a trailing ``/``, else null."""
    return F.when(F.lower(href).endswith(".zip"), F.lit("archive")).when(
        href.endswith("/"), F.lit("directory")
    )


def _resolved_links(pages: DataFrame, max_depth: int | None) -> DataFrame:
    anchors = page_anchors(pages if max_depth is None else pages.filter(F.col("depth").between(0, max_depth)))
    href = F.col("href")
    kept = anchors.filter(~href.isin(*SKIPPED_HREFS))
    for prefix in SKIPPED_PREFIXES:
        kept = kept.filter(~href.startswith(prefix))
    kept = kept.withColumn("kind", link_kind(href)).filter(F.col("kind").isNotNull())
    return kept.select(
        "page_id",
        "position",
        "href",
        "url",
        F.regexp_replace(href, r"^/+|/+$", "").alias("name"),
        "kind",
        "page_url",
        "depth",
    )


def listing_links(pages: DataFrame, max_depth: int | None = MAX_LISTING_DEPTH) -> DataFrame:
    """Archive and folder links of listing pages up to ``max_depth`` (null: any), as absolute URLs.

    Pages fetched twice give their links twice, under each page id. An href
    that can't be resolved is dropped; :func:`unresolved_links` lists those.
    """
    return _resolved_links(pages, max_depth).filter("url is not null")


def unresolved_links(pages: DataFrame, max_depth: int | None = MAX_LISTING_DEPTH) -> DataFrame:
    """Archive and folder links whose href makes no URL, for the audit of a crawl."""
    return _resolved_links(pages, max_depth).filter("url is null").drop("url")


ship_by_value(__name__)
