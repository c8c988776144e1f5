"""Whitened vectors against a plain computation."""

import math
import random

import numpy as np

from walkforward.llm.whitening import whiten

COLUMNS = "vec_id long, embedding array<float>, x string, id string, n int"


def test_whitening_equals_plain_computation(spark):
    rng = random.Random(12)
    base = [[rng.gauss(0, 1 + k) for k in range(5)] for _ in range(5)]
    vectors = {2**60 + i: np.float32(np.dot([rng.gauss(0, 1) for _ in range(5)], base) / 10 + 3).tolist() for i in range(400)}
    broken = [(1, None, "", "", 0), (2, [], "", "", 0), (3, [1.0, None, 1.0, 1.0, 1.0], "", "", 0), (4, [1.0, math.nan, 1.0, 1.0, 1.0], "", "", 0),
              (5, [-math.inf, 0.0, 0.0, 0.0, 0.0], "", "", 0), (6, [1.0, 2.0], "", "", 0), (7, [3e38, 0.0, 0.0, 0.0, 0.0], "", "", 0)]
    repeated = next(iter(vectors.items()))
    frame = spark.createDataFrame([(i, v, "", "", 0) for i, v in [*vectors.items(), repeated, (None, repeated[1])]] + broken, COLUMNS)
    got = {}
    for r in whiten(frame, 3).collect():
        got.setdefault((r.vec_id, r.component), []).append(r)

    rows = [*vectors.items(), repeated, (None, repeated[1])]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows], dtype=object)
    n, centred = len(x), len(x) * x - x.sum(axis=0)
    plain = centred.astype(float) / n
    values, axes = np.linalg.eigh(plain.T @ plain / n)
    want = np.abs(plain @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    assert sum(map(len, got.values())) == 3 * n
    for (vec_id, _), deviation, row in zip(rows, (centred**2).sum(axis=1), want, strict=True):
        for component, value in enumerate(row, 1):
            for r in got[vec_id, component]:
                assert (r.n, int(r.deviation)) == (n, deviation) and math.isclose(abs(r.whitened), value, rel_tol=1e-9, abs_tol=1e-9)
                assert math.isclose(r.explained, values[::-1][component - 1] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_whitening_of_large_values_equal_vectors_and_no_rows(spark):
    far = spark.createDataFrame([(i, [1e12 * (i % 2), 1e11 * i], "", "", 0) for i in range(6)], "vec_id long, embedding array<double>, x string, id string, n int")
    assert all(r.identity_error < 1e-4 for r in whiten(far).collect())
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], "", "", 0) for i in range(3)], COLUMNS)).collect()
    assert len(same) == 6 and {(r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in same} == {(0.0, 0.0, 1.0, 0)}
    assert whiten(spark.createDataFrame([(1, None, "", "", 0)], COLUMNS)).collect() == []
