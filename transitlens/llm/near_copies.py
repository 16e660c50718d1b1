"""Pages of a site that are near copies of one another, so that they can be counted as one.

A page is sampled by the smallest hashes of its runs of five words.  Where at
least 80 of 100 sampled runs are also on other pages of the site, the page is a
near copy, and goes by the smallest of these runs, which the other copies have
too.  A page with more text of its own stands for itself, whatever else it
shares with its site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.cluster import broadcast_if_small, checkpointed

RUN = 5
#: Runs sampled from a page.
SAMPLE = 32
#: Fewest different pages of a site that must share a run.
LEAST_PAGES = 5
#: Shared runs of 100 from which a page is a near copy.
LEAST_SHARED = 80


def sampled_runs(text: Column) -> Column:
    """The smallest hashes of a text's distinct runs; a text shorter than a run is one."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashed) - RUN, F.lit(0)))
        return F.transform(starts, lambda k: F.xxhash64(*(F.get(hashed, k + n) for n in range(RUN))))

    # The outer transform binds the hashed words once for all runs.
    bound = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), runs)
    return F.slice(F.sort_array(F.array_distinct(F.element_at(bound, 1))), 1, SAMPLE)


def near_copies(pages: DataFrame) -> DataFrame:
    """``page`` and ``copy_of`` for every near copy; other pages have no row.

    ``pages`` has ``site``, ``page``, a hash of the site and the page's whole
    text, and ``runs``.
    """
    runs = pages.distinct().select("page", F.size("runs").alias("sampled"), "site", F.explode("runs").alias("run"))
    runs = checkpointed(runs.select("page", "sampled", F.xxhash64("site", "run").alias("run")))
    shared = checkpointed(runs.groupBy("run").count().where(F.col("count") >= LEAST_PAGES).select("run"))
    found = runs.join(broadcast_if_small(shared), "run").groupBy("page", "sampled")
    found = found.agg(F.count("*").alias("shared"), F.min("run").alias("copy_of"))
    return checkpointed(found.where(100 * F.col("shared") >= LEAST_SHARED * F.col("sampled")).select("page", "copy_of"))
