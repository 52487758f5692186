"""Remove lines that many pages of one site repeat: menus, notices and footers.

Per host, the number of pages that contain a line is divided by the number of the host's pages.  Lines above a
ratio are boilerplate and are dropped from all pages of the host, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.hot_keys import join_groups
from topicflow.session import materialize

MAX_RATIO = 0.2

_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_BREAK = r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"


def page_lines(html: Column) -> Column:
    """The visible lines of an HTML page: block elements end lines, white space is collapsed, empty lines go."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _HIDDEN, ""), _BREAK, "\n"), "<[^>]*>", "")
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.coalesce(F.array_remove(lines, ""), F.array().cast("array<string>"))


def without_boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO) -> DataFrame:
    """One row per page of ``pages`` (page_id, url, html): page_id, host, text, n_lines and n_dropped.

    Rows with one url are one page of the host, with all lines that any of them has: a page that was fetched again does not make its own lines
    common.  A row whose url is null or has no host belongs to no site and keeps all of its lines, and so does a
    host's only page.  A null html gives an empty text.  No rows give no rows.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    lined = materialize(pages.select("page_id", host.alias("host"), F.xxhash64("url").alias("page"), page_lines(F.col("html")).alias("lines")))
    sited = lined.filter("host is not null")
    totals = (sited.groupBy("host", "page").agg(F.count("*").alias("rows"))
              .groupBy("host").agg(F.count("*").alias("pages"), F.sum("rows").alias("rows")))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counts = sited.select("host", "page", F.explode(hashes).alias("line")).distinct().groupBy("host", "line").agg(F.count("*").alias("having"))
    # At most (lines per page) / max_ratio lines of a host can be above the ratio.
    common = (counts.filter("having > 1").join(totals, "host").filter(F.col("having") > max_ratio * F.col("pages"))
              .groupBy("host").agg(F.collect_list("line").alias("common")))
    hosts = materialize(totals.join(common, "host", "left"))
    met = join_groups(sited, hosts, "host", "rows", lined.count()).unionByName(lined.filter("host is null"), allowMissingColumns=True)
    left = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("common", F.xxhash64(line)), F.lit(False)))
    return (met.withColumn("left", left)
            .select("page_id", "host", F.array_join("left", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("left")).cast("long").alias("n_dropped")))
