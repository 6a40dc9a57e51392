"""Boilerplate lines of a site.

Pages are grouped by host. A line that stands on more than a given part of its
host's pages is boilerplate (menus, notices, footers) and is dropped from all
of them. Text that a host repeats on few of its pages stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.plans.session import stored

#: A line on more than this part of a host's pages is boilerplate...
MAX_RATIO = 0.01
#: ...if it stands on this many pages at least, so that hosts of under 300 pages keep their own lines.
MIN_PAGES = 3


def line_keys(text: Column) -> Column:
    """A 64-bit key of each line, which ignores blanks at its ends; null for a blank line."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def boilerplate_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, lines``: the keys of each host's boilerplate lines, from pages with ``host`` and ``text``.

    Pages with the same longest line count as one, so that the lines of a much
    copied page aren't taken for boilerplate, nor those of its near duplicates. A
    host has at most its mean number of lines on a page, divided by ``max_ratio``,
    so its array doesn't grow with its pages.
    """
    longest = F.array_max(F.transform(F.split("text", "\n"), lambda x: F.struct(F.length(F.trim(x)), F.xxhash64(F.trim(x)).alias("page"))))
    pages = pages.select("host", longest["page"].alias("page"), F.array_distinct(line_keys(F.col("text"))).alias("lines"))
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    lines = pages.select("host", "page", F.explode("lines").alias("line")).where("line is not null")
    found = lines.groupBy("host", "line").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= min_pages)
    return (found.join(totals, "host").where(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, count: str | None = "lines_dropped") -> DataFrame:
    """``docs`` without the boilerplate lines of their hosts, and ``lines_dropped``, the number of them.

    A line counts once per page. Blank lines are never boilerplate. Rows
    without a host form one host of their own. A null text stays null, and a
    text of which every line goes becomes empty. All columns of ``docs``
    return, in order, then ``lines_dropped``, which takes the place of one of
    that name. ``count`` gives it another name, or None leaves it out. Repeated
    rows stay, and an empty table stays empty.
    """
    site = F.coalesce(docs[host].cast("string"), F.lit(""))
    lines = stored(boilerplate_lines(docs.select(site.alias("host"), docs[text].alias("text")), max_ratio, min_pages),
                   "boilerplate")
    every, bad = F.split(docs[text], "\n"), lines["lines"]
    keep = F.filter(every, lambda x: ~F.array_contains(bad, F.xxhash64(F.trim(x))) | (F.trim(x) == ""))
    hit = F.arrays_overlap(bad, line_keys(docs[text]))
    cleaned = {text: F.when(hit, F.array_join(keep, "\n")).otherwise(docs[text]),
               count: F.when(hit, F.size(every) - F.size(keep)).otherwise(0)}
    columns = [c for c in docs.columns if c != count] + ([count] if count else [])
    return docs.join(lines, site == lines["host"], "left").select(
        *[cleaned[c].alias(c) if c in cleaned else docs[c] for c in columns])
