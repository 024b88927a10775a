"""Whitening against numpy's covariance and exact whole-number sums."""

from __future__ import annotations

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from ordertrace.llm.whitening import fit_whitening, product_sums, whiten


@pytest.mark.parametrize(("rows", "width", "bits"), [(1, 1, 1), (63, 3, 5), (64, 2, 12), (1000, 7, 11), (130, 3, 40)])
def test_popcounts_give_exact_product_sums(rows, width, bits):
    x = np.random.default_rng(rows).integers(0, 1 << bits, (rows, width))
    assert (product_sums(x, bits) == np.triu(x.astype(object).T @ x.astype(object))).all()


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<float>, n int, whitened double")


def test_whitened_values(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + [0, 3, -50, 0.1, 1000]).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(7, rows[7][1]), (None, rows[8][1])]  # a repeated row and a missing id count like others
    unusable = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [nan, 1.0, 1.0, 1.0, 1.0]), (904, [1.0, inf, 1.0, 1.0, 1.0]), (905, [1.0, 2.0])]
    got = whiten(vectors(spark, rows + unusable), 4).collect()
    assert len(got) == 4 * len(rows) and not {r.vec_id for r in got} & {i for i, _ in unusable}

    x = np.array([[floor(1024 * e) for e in v] for _, v in rows], object)
    sums, n = x.sum(axis=0), len(rows)
    exact = {i: sum((n * a - s) ** 2 for a, s in zip(row, sums)) for (i, _), row in zip(rows, x)}
    assert all(r.deviation == exact[r.vec_id] and r.n == n for r in got)

    covariance = np.array([[float(Fraction(int(n * (x[:, i] * x[:, j]).sum() - sums[i] * sums[j]), n * n)) for j in range(5)] for i in range(5)])
    values, axes = np.linalg.eigh(covariance)
    centred = (x - sums / n).astype(float)
    for component in range(1, 5):
        value, axis = values[-component], axes[:, -component]
        want = centred @ axis / value**0.5
        mine = {r.vec_id: r.whitened for r in got if r.component == component}
        sign = np.sign(want[0] * mine[0])
        assert all(abs(mine[i] - sign * w) < 1e-6 for (i, _), w in zip(rows, want))
    assert got[0].identity_error < 1e-9
    assert abs(sum({r.component: r.explained for r in got}.values()) - values[1:].sum() / values.sum()) < 1e-9


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(vectors(spark, rows)).count() == 0
    flat = fit_whitening(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 3.0])]))
    assert flat.components.shape == (2, 1) and flat.explained[0] == 1
