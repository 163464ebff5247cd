import math

import numpy as np

from newsloom.llm import whitening


def whitened_plainly(vectors, components):
    """From the whole covariance, with the axes in any direction."""
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - fit.mean(axis=0)) @ axes[:, :components] / np.sqrt(values[:components])
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return len(fit), deviation, white, values[:components] / values.sum()


def compare(rows, vectors, components):
    n, deviation, white, explained = whitened_plainly(vectors, components)
    assert len(rows) == white.size
    got = np.zeros_like(white)
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int(deviation[r.vec_id]))
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)
        assert r.identity_error < 1e-9
    sign = np.sign((got * white).sum(axis=0))
    assert np.abs(got * sign - white).max() < 1e-8


def test_whitening_equals_the_whole_covariance(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.standard_normal((300, 40)) * np.linspace(3, 0.2, 40)).tolist()
    vectors += vectors[:50] + [vectors[0]] * 200  # repeated vectors count once
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    # Vectors that cannot be used.
    rows += [(-1, None, "x"), (-2, [None] + [0.0] * 39, "x"), (-3, [math.nan] * 40, "x"),
             (-4, [math.inf] * 40, "x"), (-5, [1e300] * 40, "x"), (-6, [], "x"), (-7, [1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    compare(whitening.whiten(spark, df, 5).collect(), vectors, 5)


def test_whitening_of_stored_embeddings(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    place = {r.vec_id: i for i, r in enumerate(stored)}
    rows = whitening.whitened_embeddings_job(spark, sf001).collect()
    renamed = [type(r)(**(r.asDict() | {"vec_id": place[r.vec_id]})) for r in rows]
    compare(renamed, [r.embedding for r in stored], 16)


def test_eigenvectors_without_spanning_the_whole_space():
    draw = np.random.default_rng(2)
    axes = np.linalg.qr(draw.standard_normal((400, 400)))[0]
    values = np.concatenate([[9, 9, 8, 8 - 1e-9], np.linspace(7, 0, 396)])
    matrix = (axes * values) @ axes.T
    widths = []

    def product(z):
        widths.append(z.shape[1])
        return matrix @ z

    found, vectors = whitening.leading_eigenpairs(product, 400, 4)
    assert np.allclose(found, values[:4], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert max(widths) <= 4


def test_fewer_vectors_than_components(spark):
    schema = "vec_id long, embedding array<float>"
    one = whitening.whiten(spark, spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))
    assert [(r.n, r.deviation, r.whitened) for r in one.collect()] == [(1, 0, None)] * 4
    two = whitening.whiten(spark, spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], schema))
    assert sorted((r.component, round(abs(r.whitened or 0), 9)) for r in two.collect()) == \
        [(1, 1.0), (1, 1.0), (2, 0.0), (2, 0.0)]
    assert whitening.whiten(spark, spark.createDataFrame([], schema)).count() == 0


def test_deviations_beyond_64_bits():
    fitted = whitening.Whitening(10 ** 10, [10 ** 16, 0], np.eye(2), np.ones(2), 2.0, 0.0)
    assert whitening.deviations(fitted, np.array([[10 ** 6 + 5, 3]])) == [(25 + 9) * 10 ** 20]
