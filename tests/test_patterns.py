"""Models over areas, fares and survey questions, on small made-up tables with known answers."""

import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from transitlens.operators.clustering import k_means
from transitlens.operators.regression import least_squares
from transitlens.plans import patterns


def test_least_squares_equal_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(1000, 3, (60, 2))
    y = 5 + x @ [2.0, -1.0] + rng.normal(0, 1, 60)
    rows = [(float(a), float(b), float(c)) for (a, b), c in zip(x, y, strict=True)] + [(None, 1.0, 1.0)]
    fit = least_squares(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"])
    design = np.column_stack([np.ones(60), x])
    beta, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest[0] / 57)
    assert fit.observations == 60
    assert [v[0] for v in fit.terms.values()] == pytest.approx(beta.tolist(), rel=1e-6)
    assert [v[1] for v in fit.terms.values()] == pytest.approx(errors.tolist(), rel=1e-5)
    assert fit.r_squared == pytest.approx(1 - rest[0] / ((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize("rows", [[(1, 2, 3)] * 9, [(k, 2 * k + 1, k * k) for k in range(9)], [(k, k * k, k) for k in range(3)], []])
def test_undetermined_fits_have_no_estimate(spark, rows):
    fit = least_squares(spark.createDataFrame(rows, "a int, b int, y int"), "y", ["a", "b"])
    assert fit.observations == len(rows) and fit.r_squared is None
    assert set(fit.terms.values()) == {(None, None)}


def test_segments_are_near_the_best_and_repeatable(spark):
    rng = random.Random(5)
    points = [[rng.randrange(1000), rng.randrange(1000)] for _ in range(9)]
    frame = spark.createDataFrame([(p,) for p in points], "point array<long>").cache()

    def cost(groups):
        sums = []
        for g in range(3):
            own = np.array([p for p, at in zip(points, groups, strict=True) if at == g], dtype=float).reshape(-1, 2)
            sums.append(((own - own.mean(0)) ** 2).sum() if len(own) else 0.0)
        return sum(sums)

    centres = np.array(k_means(frame, 3))
    found = [int(((centres - p) ** 2).sum(1).argmin()) for p in points]
    assert cost(found) <= 1.1 * min(cost(g) for g in itertools.product(range(3), repeat=9))
    assert k_means(frame.repartition(5), 3) == centres.tolist()
    few = spark.createDataFrame([([1, 1],)] * 4 + [([5, 5],)], "point array<long>")
    assert sorted(k_means(few, 3)) == [[1.0, 1.0], [5.0, 5.0]] and k_means(few.where("false"), 3) == []


def test_segments_are_numbered_by_transit_share(spark):
    rows = [(a, m, Decimal(s)) for a, t in enumerate((10, 60, 11, 61, 30)) for m, s in (("public transport", t), ("vehicle driver", 100 - t), ("other", 50))]
    survey = spark.createDataFrame([*rows, (9, "bicycle", None)], "lga_id long, travel_mode string, mode_share decimal(5,2)")
    got = {r.lga_id: r for r in patterns.area_travel_segments(patterns.travel_habits(survey), 4).collect()}
    assert [got[a].segment for a in (1, 3, 4, 0, 2, 9)] == [0, 0, 1, 2, 2, 3]
    assert got[0].distance == pytest.approx(0.5**0.5) and got[9].pt_share == 0.0


def test_peers_are_others_within_reach(spark):
    rows = [(1, 2016, "A", "12.30", "0.10"), (2, 2016, "B", "17.30", "0.30"), (3, 2016, "B", "17.31", "0.50"), (4, 2016, "A", "12.40", "0.90"),
            (5, 2021, "C", "12.30", "0.10"), (6, 2016, "D", None, "0.10"), (7, 2016, "E", "17.30", None)]
    rows = [(*r[:3], *(None if v is None else Decimal(v) for v in r[3:])) for r in rows]
    areas = spark.createDataFrame(rows, "record_id long, year int, lga_name string, cbd_distance decimal(6,2), usage_share decimal(6,2)")
    got = {r.record_id: (r.peers, r.peer_usage, r.usage_ratio) for r in patterns.area_usage_against_peers(areas).collect()}
    assert got[1] == (1, 0.3, pytest.approx(1 / 3)) and got[2] == (2, 0.5, 0.6) and got[3] == (1, 0.9, pytest.approx(5 / 9))
    assert got[5] == got[6] == (0, None, None) and got[7][0] == 4 and got[7][2] is None


SCORES = "year int, travel_mode string, service_driver string, service_attribute string, metric string, score double"
