"""Hard negatives and whitening against plain numpy, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from perpflow.llm import hard_negatives, whitening

SCHEMA = "vec_id long, label int, vector array<long>, anchor string, block string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, label, vector, "extra", None) for i, label, vector in rows], SCHEMA)


def _by_scanning(rows, is_anchor, positives=5, negatives=3):
    rows = [(i, label, np.array(vector)) for i, label, vector in rows if label is not None and vector is not None]
    found = []
    for anchor, own, a in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(a @ v), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [(n, i) for n, i, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [2, 60])  # few different values give many ties
def test_hard_negatives_are_those_of_a_full_scan(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    random = np.random.default_rng(spread)
    rows = [(i, int(random.integers(3)), random.integers(-spread, spread + 1, 6).tolist()) for i in range(400)]
    rows += [(400, None, [1] * 6), (405, 1, None), (410, 2, [0] * 6), (415, 7, [spread] * 6)]
    mined = hard_negatives.mine_hard_negatives(_frame(spark, rows), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, mined.collect())) == _by_scanning(rows, lambda i: i % 5 == 0)


def test_no_anchors_give_no_negatives(spark):
    for rows in ([], [(1, 1, [1, 2]), (2, 2, [1, 2])]):
        assert hard_negatives.mine_hard_negatives(_frame(spark, rows), F.col("vec_id") == 7).count() == 0


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(300, 5)) @ random.normal(size=(5, 5)) * 50 + 10**6).astype(np.int64).tolist()
    rows = [(i, 0, v) for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [(900, 0, None), (901, 0, [1, None, 3, 4, 5]), (902, 0, [1, 2])]
    result = whitening.whiten(_frame(spark, rows + odd), components=4).toPandas()
    assert len(result) == 302 * 4 and set(result["n"]) == {300}
    values = result.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    fit = np.array(vectors, dtype=object)
    assert np.abs(values[:300].T @ values[:300] / 300 - np.eye(4)).max() < 1e-9 > result["identity_error"].max()
    assert (values[300] == values[0]).all()
    apart = 300 * fit - fit.sum(axis=0)
    assert [int(d) for d in result[result["component"] == 1].sort_values("vec_id")["deviation"]][:300] == (apart**2).sum(axis=1).tolist()
    variances = np.linalg.eigvalsh(np.cov(np.array(vectors).T, bias=True))[::-1]
    assert np.allclose(result.groupby("component")["explained"].first(), variances[:4] / variances.sum())


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, 0, None)], [(1, 0, [])], [(1, 0, [3, 4]), (2, 0, [3, 4])]):
        assert whitening.whiten(_frame(spark, rows)).count() == 0
    # Two points lie on one line.
    line = whitening.whiten(_frame(spark, [(1, 0, [0, 0]), (2, 0, [3, 4])])).orderBy("vec_id").collect()
    assert [(r.component, abs(round(r.whitened, 9)), r.explained, r.deviation) for r in line] == [(1, 1.0, 1.0, 25)] * 2


def test_cross_products_are_exact():
    vectors = np.random.default_rng(3).integers(0, 2**20, (130, 7))
    assert (whitening.cross_products(vectors, 20) == vectors.T @ vectors).all()
