"""Line removal by how common each line is within its site.

A line is boilerplate if the share of a site's pages that contain it exceeds a
ratio.  Lines travel as 64-bit hashes, counted map-side first, so neither a large
site nor a very common line gathers in one task.  A site has at most its mean
number of lines per page divided by the ratio of boilerplate lines, so the list
of them stays short however many pages the site has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import free_name
from tidewater.sources.tables import store

RATIO = 0.08
SURE_PAGES = 5
_WORD = r"[^\x20\x09-\x0D]"
_BLOCK = "address|article|aside|body|br|div|dd|dl|dt|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|tr|ul"


def html_lines(html: Column) -> Column:
    """Visible text of a page with one line per block element; scripts, styles, the head and comments are left out."""
    shown = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>", "")
    broken = F.regexp_replace(shown, rf"(?i)</?(?:{_BLOCK})\b[^>]*>", "\n")
    plain = F.regexp_replace(broken, r"<[^>]*>", "")
    return F.trim(F.regexp_replace(plain, r"(?:\n|\s(?<!\s\s)\s*\n)\s*", "\n"), F.lit("\n"))


def host(url: Column) -> Column:
    """Lower-case host name of a URL; NULL without one."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def drop_site_lines(pages: DataFrame, work: str, site: str, text: str = "text", dropped: str | None = None, ratio: float = RATIO, sure_pages: int = SURE_PAGES) -> DataFrame:
    """The same rows and columns, without the lines that more than ``ratio`` of their site's pages contain.

    A line counts once per page and only if it has a word, so blank lines stay.
    On fewer than ``sure_pages`` pages it could repeat by chance or because a page was
    copied: then the pages must differ, and a line on just two must be on half of the
    site's pages.  Rows without a site form a site of their own.  A NULL text stays NULL, and a page may
    end up empty.  ``dropped`` names a column for the number of lines removed; a
    column of that name is replaced.  ``work`` is a new folder.
    """
    lines = F.split(F.col(text), "\n")
    keys = F.array_distinct(F.transform(F.filter(lines, lambda x: x.rlike(_WORD)), lambda x: F.xxhash64(x)))
    each = pages.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.explode(keys).alias("line"))
    with_line = each.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"), (F.min("page") != F.max("page")).alias("differ")).where("n > 1")
    totals = pages.groupBy(F.col(site).alias("its_site")).agg(F.count(F.lit(1)).alias("total"))
    common = with_line.join(totals, F.col("site").eqNullSafe(F.col("its_site"))).where(F.col("n") > ratio * F.col("total"))
    common = common.where((F.col("n") >= sure_pages) | (F.col("differ") & ((F.col("n") > 2) | (2 * F.col("n") >= F.col("total")))))
    name = free_name(pages, "_boilerplate")
    listed = store(common.groupBy("site").agg(F.collect_list("line").alias("lines")).select(F.struct("site", "lines").alias(name)), f"{work}/boilerplate")

    joined = pages.join(listed, pages[site].eqNullSafe(listed[f"{name}.site"]), "left")
    common_lines = F.col(f"{name}.lines")
    kept = F.filter(lines, lambda x: ~(F.array_contains(common_lines, F.xxhash64(x)) & x.rlike(_WORD)))
    cleaned = F.when(common_lines.isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    count = F.when(common_lines.isNull(), 0).otherwise(F.coalesce(F.size(lines) - F.size(kept), F.lit(0)))
    out = [cleaned.alias(text) if c == text else F.col(f"`{c}`") for c in pages.columns if c != dropped]
    return joined.select(*out, *([count.cast("long").alias(dropped)] if dropped else []))
