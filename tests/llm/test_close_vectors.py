"""Groups of close vectors against all cosines."""

import numpy as np

from cinelake.llm import close_vectors


def test_groups_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(close_vectors, "PART", 8)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 17))
    cells = [centres[i % 6] + rng.standard_normal(17) * 0.12 * (i % 3) for i in range(90)]
    rows = [(i, v.tolist(), i % 6 // 3) for i, v in enumerate(cells)]
    rows += [(100 + i, rows[4][1], rows[4][2]) for i in range(5)] + [(110, [2 * x for x in rows[4][1]], rows[4][2])]
    odd = [(200, None, 0), (201, [0.0] * 17, 0), (202, [], 0), (203, rows[0][1], None), (204, [None] * 17, 0), (205, [float("nan")] * 17, 0)]
    sides = np.array([r[1] for r in rows])
    sides /= np.linalg.norm(sides, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (sides @ sides.T >= close_vectors.LEAST_COSINE) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in rows])
    least = ids.copy()
    for _ in rows:
        least = np.minimum(least, np.where(linked, least, 999).min(1))
    want = {i: (n, c) for i, n, c in zip(ids.tolist(), linked.sum(1).tolist(), least.tolist())}
    want |= {r[0]: (0, r[0]) for r in odd}
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in close_vectors.vector_groups(df).collect()}
    assert got == want


def test_an_empty_table_has_no_groups(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert close_vectors.vector_groups(empty).count() == 0
