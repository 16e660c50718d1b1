"""Removal of lines that many pages of one site repeat.

For every site, the pages that contain a line are counted and divided by the
site's pages; lines above a ratio are boilerplate and leave every text of the
site.  Copies and near copies of a page count as one page, so an article that
was collected many times doesn't turn its own text into boilerplate.

Lines are compared without surrounding spaces.  Blank lines are never counted
or removed.  A NULL site is a site of its own; a NULL text stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.cluster import broadcast_if_small, checkpointed, unused_name
from transitlens.llm.near_copies import near_copies, sampled_runs

#: Share of a site's pages from which a line counts as boilerplate.
BOILERPLATE_RATIO = 0.05
#: Fewest pages of a site that must share a line.
LEAST_PAGES = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, site: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """One row per site with boilerplate: ``site_key`` and the hashes of its lines.

    A site with n lines on a mean page has at most n / ratio such lines, so the
    array of a site is bounded whatever its number of pages.
    """
    lines = F.array_distinct(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""))
    filled = pages.where(F.col(text).isNotNull())
    page = F.xxhash64(site, text).alias("page")
    copies = near_copies(filled.select(F.col(site).alias("site"), page, sampled_runs(F.col(text)).alias("runs")))
    found = filled.select(
        F.col(site).alias("site_key"),
        page,
        # The hash 0 stands for the page itself.
        F.explode(F.array_append(F.transform(lines, _line_key), F.lit(0).cast("long"))).alias("line"),
    )
    found = found.join(broadcast_if_small(copies), "page", "left").select("site_key", F.coalesce("copy_of", "page").alias("page"), "line")
    counted = found.distinct().groupBy("site_key", "line").agg(F.count("*").alias("pages"))
    counted = checkpointed(counted.where((F.col("pages") >= least_pages) | (F.col("line") == 0)))
    totals = counted.where("line = 0").select(F.col("site_key").alias("site_total"), F.col("pages").alias("total"))
    return (
        counted.where("line <> 0")
        .join(totals, F.col("site_key").eqNullSafe(F.col("site_total")))
        .where(F.col("pages") > ratio * F.col("total"))
        .groupBy("site_key")
        .agg(F.collect_list("line").alias("dropped_lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """Every row with boilerplate lines taken out of its text, and ``n_removed``, the lines taken out."""
    rows = pages.drop("n_removed")
    key, dropped, left = (unused_name(rows, name) for name in ("site_key", "dropped_lines", "left_lines"))
    known = checkpointed(boilerplate_lines(pages, site, text, ratio, least_pages).toDF(key, dropped))
    joined = rows.join(broadcast_if_small(known, 10_000), rows[site].eqNullSafe(known[key]), "left")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(dropped, _line_key(x)))
    return (
        joined.withColumn(left, F.when(F.col(dropped).isNotNull(), kept))
        .withColumn("n_removed", F.coalesce(F.size(lines) - F.size(left), F.lit(0)))
        .withColumn(text, F.when(F.col("n_removed") > 0, F.array_join(left, "\n")).otherwise(F.col(text)))
        .select(*rows.columns, "n_removed")
    )
