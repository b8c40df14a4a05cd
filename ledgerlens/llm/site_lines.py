"""Line deduplication relative to each site.

A line that stands on a large share of a host's pages is boilerplate there:
navigation, notices, footers. Pages are counted per host and line, divided by
the host's pages, and lines above the ratio are dropped from the host's pages.
The same line stays on hosts where it is rare.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.storage import shared_dir

# Elements that begin or end a line of text.
LINE_TAGS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h1|h2|h3|h4|h5|"
             "h6|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul")


def text_lines(html: Column) -> Column:
    """The visible lines of a page: scripts, styles and comments removed, split at line tags and line breaks."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{LINE_TAGS})\b[^<>]*>", "\n")
    text = F.regexp_replace(text, r"<[/!a-zA-Z][^<>]*>", "")
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda x: F.trim(x)), lambda x: x != "")


def host_of(url: Column) -> Column:
    """The host name in lower case, or an empty text for a null or unusual address."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def drop_site_lines(pages: DataFrame, ratio: float = 0.3, least_pages: int = 3) -> DataFrame:
    """Per page: ``page_id, host, n_lines, n_dropped, text``; text joins the lines that stay.

    ``pages`` needs ``page_id, url, html``; other columns are ignored. A line
    goes when more than ``ratio`` of its host's pages hold it, and at least
    ``least_pages`` do: on a host with one page every line has ratio 1. A line
    counts once per page. Null pages have no lines; pages without a host form
    one site. Rows that repeat are pages of their own. An empty table gives no
    rows.

    Counting combines within tasks first, so neither a large host nor a very
    common line meets in one task. A host has fewer than its mean number of
    lines per page / ``ratio`` such lines, so they fit in one row per host.
    """
    path = os.path.join(shared_dir(pages.sparkSession), "site-lines", uuid.uuid4().hex)
    pages.select("page_id", host_of(F.col("url")).alias("host"),
                 text_lines(F.coalesce("html", F.lit(""))).alias("lines")).write.parquet(path)
    split = pages.sparkSession.read.parquet(path)  # pages are parsed once
    hashes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    counts = split.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = split.groupBy(F.col("host").alias("of")).agg(F.count(F.lit(1)).alias("pages"))
    common = counts.where(F.col("n") >= least_pages).join(
        totals, F.col("host") == F.col("of")).where(F.col("n") > ratio * F.col("pages"))
    site = common.groupBy(F.col("host").alias("site")).agg(F.collect_set("line").alias("boilerplate"))
    joined = split.join(site, F.col("host") == F.col("site"), "left")
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("boilerplate", F.xxhash64(x))))
    return joined.select("page_id", "host", "lines", kept.alias("kept")).select(
        "page_id", "host", F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
