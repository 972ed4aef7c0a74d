"""Removal of boilerplate lines by how frequent they are within their site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.storage import stored


def html_lines(html: Column) -> Column:
    """The text of a page, one line for each block element; scripts, styles and comments are left out."""
    text = F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)<(/?(p|div|li|ul|ol|h[1-6]|tr|table|nav|article|section|header|footer|title)|br)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\v")))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def drop_site_boilerplate(pages: DataFrame, host: str = "host", text: str = "text", max_ratio: float = 0.05,
                          min_pages: int = 3) -> DataFrame:
    """Drop the lines that stand on more than `max_ratio` of a host's pages and on at least `min_pages`.

    A line is the text between line feeds, compared without surrounding blanks; blank lines always stay.
    Lines of a page count once. Sites rotate adverts and footers, so each may stand on a small share of the
    pages only; the default ratio finds lines that take turns with up to 18 others. On hosts of fewer than
    60 pages `min_pages` decides, which spares lines that two pages share by chance.

    Returns the columns of `pages` with `text` cleaned, plus `n_lines` (lines before) and `dropped_lines`.
    A null text stays null with 0 lines; null hosts form one site; repeated rows count as pages of their
    own; an empty table gives an empty result.

    A host has at most (mean lines a page) / `max_ratio` such lines, so the list joined to each page is
    small however many pages the host has. Counts combine before the shuffle. The lists are stored first, so
    Spark knows their size: it sends short ones to the pages, and can split a large host if it joins by host.
    """
    if not 0 < max_ratio < 1:
        raise ValueError("max_ratio must lie between 0 and 1")
    site = F.coalesce(F.col(host), F.lit(""))
    lines = F.split(F.col(text), "\n")
    seen = pages.select(site.alias("site"), F.explode(F.array_distinct(F.transform(lines, lambda x: F.btrim(x)))).alias("line"))
    totals = pages.groupBy(site.alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    boilerplate = stored(
        seen.filter(F.col("line") != "").groupBy("site", "line").agg(F.count(F.lit(1)).alias("found"))
        .filter(F.col("found") >= min_pages).join(totals, "site")
        .filter(F.col("found") > F.col("pages") * max_ratio)
        .groupBy("site").agg(F.collect_list("line").alias("__common"))
        .withColumnRenamed("site", "__site")
    )
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("__common"), F.btrim(x)))
    joined = pages.join(boilerplate, site == F.col("__site"), "left")
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(lines))
    cleaned = F.when(F.col("__common").isNull(), lines).otherwise(kept)
    return joined.select(
        *[F.array_join(cleaned, "\n").alias(c) if c == text else pages[c] for c in pages.columns],
        n_lines.alias("n_lines"),
        (n_lines - F.when(F.col(text).isNull(), 0).otherwise(F.size(cleaned))).alias("dropped_lines"))
