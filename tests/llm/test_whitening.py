"""Whitened embeddings against NumPy's eigenvectors over the same integers."""

import math

import numpy as np
import pytest

from cinelake.llm.whitening import in_units, principal_components, whitening_report

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def _vectors(size=6, n=40):
    return np.random.default_rng(3).standard_normal((n, size)) @ np.diag(np.arange(size, 0, -1) / 4)


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "other", 7) for i, v in enumerate(vectors)], SCHEMA)


def test_equals_a_plain_eigendecomposition(spark):
    sound = [v.tolist() for v in _vectors()]
    sound += [sound[0]] * 30 + [sound[1]]  # copies count once for the components
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    short = [[1.0, 2.0], []]
    rows = _table(spark, sound + odd + short)
    got = {}
    for r in whitening_report(rows, 4).collect():
        got.setdefault(r.vec_id, []).append(r)
    assert set(got) == set(range(len(sound))) | {len(sound) + len(odd), len(sound) + len(odd) + 1}

    x = np.floor(np.array(sound, np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    whitened = np.array([[r.whitened for r in sorted(got[i], key=lambda r: r.component)] for i in range(len(sound))])
    signs = np.sign((whitened * expected).sum(0))
    np.testing.assert_allclose(whitened * signs, expected, atol=1e-9)
    for i in range(len(sound)):
        assert [r.component for r in sorted(got[i])] == [1, 2, 3, 4]
        assert {(r.n, r.deviation) for r in got[i]} == {(n, int(((n * x[i] - sums) ** 2).sum()))}
        np.testing.assert_allclose([r.explained for r in sorted(got[i])], values / np.cov(fit.T, bias=True).trace())
        assert all(r.identity_error < 1e-9 for r in got[i])
    # Vectors of another length stay, without components.
    for i in (len(sound) + len(odd), len(sound) + len(odd) + 1):
        assert [(r.component, r.whitened, r.deviation) for r in got[i]] == [(None, None, None)]


def test_tables_without_variance(spark):
    assert whitening_report(_table(spark, [])).count() == 0
    same = whitening_report(_table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation) for r in sorted(same)] == [(i, None, 1, 0) for i in range(3)]


def test_directions_without_variance_are_no_components(spark):
    rows = whitening_report(_table(spark, [[float(i), 1.0, 2.0 * i] for i in range(9)])).collect()
    assert len(rows) == 9 and all(r.component == 1 and abs(r.explained - 1) < 1e-12 for r in rows)


def test_entries_beyond_the_integers_are_bounded(spark):
    rows = _table(spark, [[3e38, -3e38], [-0.01, 0.01], [0.0, 1.0]])
    assert [r.x for r in rows.select("vec_id", in_units(rows.embedding).alias("x")).sort("vec_id").collect()] == [
        [(1 << 40) + 1_000_000, -(1 << 40) + 1_000_000], [999_999, 1_000_000], [1_000_000, 1_000_064],
    ]
    assert whitening_report(rows).count() > 0


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1, 1], [3, 3 - 1e-12, 1, 1e-3, 0, 0], [1] * 8, [4], [2, 1]])
def test_close_eigenvalues_keep_orthogonal_components(values):
    turned = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values),) * 2))[0]
    matrix = turned @ np.diag(np.array(values, float)) @ turned.T
    for m in (matrix, np.diag(np.array(values, float))):
        found, vectors = principal_components(m, 5)
        expected = [v for v in values if v > 1e-14][:5]
        np.testing.assert_allclose(found, expected, atol=1e-14 * len(values) * max(values))
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
        np.testing.assert_allclose(m @ vectors, vectors * found, atol=1e-13 * max(values))
