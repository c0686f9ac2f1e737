"""Listing links, periods and latest files against a plain-Python version."""

from __future__ import annotations

import re
from urllib.parse import urljoin, urlparse

import pyarrow.parquet as pq
import pytest

from balancete import jobs
from balancete.operators.manifest import latest_files
from balancete.sources.listings import listing_links, unresolved_links, url_host
from tests.conftest import table_folders

HREF = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I | re.S)


def brute_links(pages):
    out = []
    for p in pages:
        if not 0 <= p["depth"] <= 3:
            continue
        for pos, m in enumerate(HREF.finditer(p["html"]), start=1):
            href = m.group(1).strip("\"'")
            if href in ("../", "./") or href.startswith(("?", "/")):
                continue
            kind = "archive" if href.lower().endswith(".zip") else ("directory" if href.endswith("/") else None)
            if kind is None:
                continue
            out.append(dict(page_id=p["page_id"], position=pos, href=href, url=urljoin(p["url"], href),
                            name=href.strip("/"), kind=kind, page_url=p["url"], depth=p["depth"]))
    return out


def brute_period(name):
    low = name.lower()
    m = re.search(r"(\d)t(\d{2,4})", low)
    if m:
        y = m.group(2)
        return int(y if len(y) == 4 else "20" + y), int(m.group(1))
    m = re.search(r"(\d{4})_(\d)_trim", low)
    if m:
        return int(m.group(1)), int(m.group(2))
    return None


def brute_latest(links):
    hosts = {}
    for l in links:
        if l["depth"] == 0 and l["kind"] == "directory" and re.fullmatch(r"[0-9]{4}", l["name"]):
            hosts.setdefault(urlparse(l["page_url"]).hostname, set()).add((int(l["name"]), l["url"]))
    out = []
    for host, folders in hosts.items():
        years = sorted({y for y, _ in folders}, reverse=True)[:3]
        prefixes = [u for y, u in folders if y in years]
        best = {}
        for l in links:
            if l["kind"] != "archive" or urlparse(l["page_url"]).hostname != host:
                continue
            period = brute_period(l["name"])
            if period is None or not any(l["url"].startswith(p) for p in prefixes):
                continue
            at = (l["page_id"], l["position"])
            if l["url"] not in best or at > best[l["url"]][0]:
                best[l["url"]] = (at, period, l["name"])
        ranked = sorted(best.items(), key=lambda kv: (kv[1][1], kv[1][0]), reverse=True)[:3]
        out += [(host, p[0], p[1], name, url) for url, (_, p, name) in ranked]
    return sorted(out)


@pytest.fixture(scope="module")
def folders(data_dir):
    return table_folders(data_dir, ("sf0.001", "sf0.1", "odd"))


def _pages(folder):
    return pq.read_table(f"{folder}/listing_pages.parquet").to_pylist()


def test_listing_links(spark, folders):
    for folder in folders:
        want = sorted((l["page_id"], l["position"], l["href"], l["url"], l["name"], l["kind"]) for l in brute_links(_pages(folder)))
        got = sorted(tuple(r) for r in jobs.listing_links(spark, folder).collect())
        assert got == want


def test_manifest_periods(spark, folders):
    for folder in folders:
        want = []
        for l in brute_links(_pages(folder)):
            period = brute_period(l["name"]) if l["kind"] == "archive" else None
            if period:
                want.append((l["page_id"], l["position"], period[0], period[1], l["name"], l["url"]))
        got = sorted(tuple(r) for r in jobs.manifest_periods(spark, folder).collect())
        assert got == sorted(want)


def test_latest_files_and_pending(spark, folders):
    for folder in folders:
        want = brute_latest(brute_links(_pages(folder)))
        got = sorted(tuple(r) for r in jobs.latest_files(spark, folder).collect())
        assert got == want
        landed = {r["filename"] for r in pq.read_table(f"{folder}/landed_files.parquet").to_pylist()}
        pending = sorted(tuple(r) for r in jobs.archive_manifest(spark, folder).collect())
        assert pending == [w for w in want if w[3] not in landed]


def test_listing_links_rules(spark):
    # a made-up listing page with each kind of link
    html = (
        '<a href="?C=N;O=D">Name</a><a href="../">up</a><a href="./">here</a>'
        "<a HREF='2024/'>2024/</a><a href=\"/icons/\">i</a><a href=\"1T2024.ZIP\">z</a>"
        '<a href="notas.pdf">p</a><a href="https://other.example/x/2T2024.zip">abs</a>'
        '<a name="anchor-only">none</a><a href="sub/../3T2024.zip">dots</a>'
    )
    pages = spark.createDataFrame(
        [(1, "https://h.example/root/", 0, None, html), (2, "https://h.example/root/a/b/c/d/", 4, None, html)],
        "page_id long, url string, depth int, fetched_at timestamp, html string",
    )
    from balancete.sources.listings import listing_links

    got = [tuple(r) for r in listing_links(pages).select("page_id", "position", "url", "name", "kind").orderBy("position").collect()]
    assert got == [
        (1, 4, "https://h.example/root/2024/", "2024", "directory"),
        (1, 6, "https://h.example/root/1T2024.ZIP", "1T2024.ZIP", "archive"),
        (1, 8, "https://other.example/x/2T2024.zip", "https://other.example/x/2T2024.zip", "archive"),
        (1, 9, "https://h.example/root/3T2024.zip", "sub/../3T2024.zip", "archive"),
    ]


def test_awkward_pages(spark):
    """Made-up HTML with what a pattern over the source would get wrong."""
    html = (
        '<a data-href="no.zip">x</a><!-- <a href="old.zip">x</a> --><a title="a > b" href="1T2024.zip">x</a>'
        '<a href="http://[bad/1T2024.zip">x</a><a href="a&#32;b.zip">x</a><A HREF=2T2024.ZIP>x</A>'
        '<a href>x</a><a href="3T2024.zip">x</a>'
    )
    rows = [(1, "http://dados_abertos.example/x y/", 0, None, html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, depth int, fetched_at timestamp, html string")
    found = {r.position: (r.href, r.url) for r in listing_links(pages).collect()}
    base = "http://dados_abertos.example/x y/"
    names = {1: ("1T2024.zip", "1T2024.zip"), 3: ("a b.zip", "a b.zip"), 4: ("2T2024.ZIP", "2T2024.ZIP"), 6: ("3T2024.zip", "3T2024.zip")}
    assert found == {at: (href, base + name) for at, (href, name) in names.items()}
    assert [r.href for r in unresolved_links(pages).collect()] == ["http://[bad/1T2024.zip"]
    assert pages.select(url_host("url")).first()[0] == "dados_abertos.example"


def test_hosts_and_links_take_one_python_step(spark):
    urls = {"https://me:x@Files.Example:8080/a@b/": "files.example", "ftp://h?x://y": "h", "no-host/": None, "http://": None, "http://:80/": None}
    pages = spark.createDataFrame(
        [(at, url, 0, None, '<a href="2024/">x</a>') for at, url in enumerate(urls)],
        "page_id long, url string, depth int, fetched_at timestamp, html string",
    )
    assert {r[0]: r[1] for r in pages.select("url", url_host("url")).collect()} == urls
    assert "EvalPython" not in latest_files(listing_links(pages))._jdf.queryExecution().executedPlan().toString()
