"""Long-to-wide comparison of categories.

``pivot()`` with several measures plans one aggregation per measure; a
single aggregation of conditional expressions does the same in one shuffle,
and Catalyst prunes measures nobody reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(
    df: DataFrame,
    keys: list[str],
    on: str,
    categories: dict[str, object],
    measures: dict[str, str],
    agg: str = "max",
) -> DataFrame:
    """One row per ``keys`` with ``<prefix>_<measure>`` columns.

    ``categories`` maps an output prefix to the value of ``on`` it stands
    for; ``measures`` maps an output measure name to its source column.
    Each cell is ``agg`` over the category's rows, NULL when it has none.
    Keys having rows of any listed category appear."""
    fn = getattr(F, agg)
    exprs = []
    for prefix, value in categories.items():
        hit = F.col(on) == F.lit(value)
        for name, source in measures.items():
            exprs.append(fn(F.when(hit, F.col(source))).alias(f"{prefix}_{name}"))
    return df.where(F.col(on).isin(list(categories.values()))).groupBy(*keys).agg(*exprs)
