"""Whitening against a dense eigensolver and exact integers."""

import numpy as np
import pytest

from ledgerloom.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "other") for k, v in vectors], SCHEMA)


def test_components_equal_a_dense_eigensolver(spark, tmp_path):
    draw = np.random.default_rng(3)
    data = (draw.standard_normal((400, 12)) * np.linspace(3, 0.5, 12) @ draw.standard_normal((12, 12))).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(1000 + k, data[0].tolist()) for k in range(200)]  # many copies of one
    rows += [(7, None), (8, []), (9, [1.0] * 3), (10, [float("nan")] * 12), (11, [None] * 12), (12, [float("inf")] * 12), (None, data[1].tolist())]
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    out = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    x = np.floor(data.astype(float) * 256).astype(int)
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(out) == 601 * 4 and set(out["n"]) == {n}
    assert out["identity_error"].max() < 1e-12
    for k in range(4):
        own = out[(out["component"] == k + 1) & (out["vec_id"] < 400)].sort_values("vec_id").drop_duplicates("vec_id")
        expected = (x - total / n) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        got = own["whitened"].to_numpy()
        assert np.abs(got - expected * np.sign(got @ expected)).max() < 1e-9
        assert own["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-12)
        assert own["deviation"].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_large_entries_keep_exact_deviations(spark):
    data = [[2.0**40, 1.0], [-(2.0**40), 2.0], [0.0, 5.0]]
    rows, _ = whitening.whiten(table(spark, list(enumerate(data))))
    x = [[int(c * 256) for c in v] for v in data]
    total = [sum(v[k] for v in x) for k in range(2)]
    expected = [sum((3 * c - s) ** 2 for c, s in zip(v, total)) for v in x]
    assert [int(r["deviation"]) for r in rows.orderBy("vec_id").collect()] == expected


def test_degenerate_tables(spark):
    rows, found = whitening.whiten(table(spark, []))
    assert rows.count() == 0 and found is None
    rows, found = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))  # one distinct vector has no variance
    assert found.rows == 1 and [r["whitened"] for r in rows.collect()] == [[], []]
    rows, found = whitening.whiten(table(spark, [(1, [0.0, 1.0, 1.0]), (2, [1.0, 1.0, 1.0]), (3, [5.0, 1.0, 1.0])]))
    assert len(found.variances) == 1 and rows.count() == 3
