"""Linear least squares from distributed sums.

One aggregation yields means, variances and covariances; Spark merges them
without the cancellation that plain sums of squares suffer.  What is left to
solve has one equation per predictor, whatever the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
#: Share of a predictor's variance that the others must leave unexplained.
LEAST_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Fit:
    """``terms`` maps each term, the intercept first, to its coefficient and standard error."""

    terms: dict[str, tuple[float | None, float | None]]
    observations: int
    r_squared: float | None


def _inverse(matrix: list[list[float]]) -> list[list[float]] | None:
    """The inverse of a correlation matrix, or None if a row is a mix of the others."""
    size = len(matrix)
    rows = [[*row, *(float(i == j) for j in range(size))] for i, row in enumerate(matrix)]
    for i in range(size):
        if rows[i][i] < LEAST_TOLERANCE:
            return None
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(size):
            if j != i:
                rows[j] = [a - rows[j][i] * b for a, b in zip(rows[j], rows[i], strict=True)]
    return [row[size:] for row in rows]


def least_squares(rows: DataFrame, response: str, predictors: list[str]) -> Fit:
    """Fit ``response`` on ``predictors`` with an intercept, over rows that have all of them.

    Standard errors are the classical ones.  Without a row to spare, or with
    predictors that don't determine the estimate, all estimates are None."""
    names = [*predictors, response]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    complete = rows.select(*(F.col(c).cast("double").alias(c) for c in names)).dropna()
    sums = complete.agg(
        F.count("*").alias("n"),
        *(F.avg(c).alias(f"mean_{i}") for i, c in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i, j in pairs),
    ).first()
    n, size = sums["n"], len(predictors)
    nothing = Fit({t: (None, None) for t in (INTERCEPT, *predictors)}, n, None)
    if n < size + 2:
        return nothing
    means = [sums[f"mean_{i}"] for i in range(size + 1)]
    cov = {(i, j): sums[f"cov_{i}_{j}"] for i, j in pairs} | {(j, i): sums[f"cov_{i}_{j}"] for i, j in pairs}
    scale = [sqrt(max(cov[i, i], 0.0)) for i in range(size)]
    # A constant column can keep a trace of variance from rounding.
    if any(s <= 1e-12 * abs(m) for s, m in zip(scale, means[:size], strict=True)):
        return nothing
    inverse = _inverse([[cov[i, j] / scale[i] / scale[j] for j in range(size)] for i in range(size)])
    if inverse is None:
        return nothing
    precision = [[inverse[i][j] / scale[i] / scale[j] for j in range(size)] for i in range(size)]
    slopes = [sum(precision[i][j] * cov[j, size] for j in range(size)) for i in range(size)]
    total = cov[size, size]
    left = max(total - sum(b * cov[i, size] for i, b in enumerate(slopes)), 0.0)
    noise = left / (n - size - 1)
    at_zero = 1 + sum(means[i] * precision[i][j] * means[j] for i in range(size) for j in range(size))
    terms = {INTERCEPT: (means[size] - sum(b * m for b, m in zip(slopes, means, strict=False)), sqrt(noise * at_zero))}
    terms |= {c: (slopes[i], sqrt(noise * precision[i][i])) for i, c in enumerate(predictors)}
    return Fit(terms, n, 1 - left / total if total > 0 else None)
