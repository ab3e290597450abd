import numpy as np

from harrow.models.linear_effects import fit_effects


def test_effects_match_the_normal_equations(spark):
    rng = np.random.default_rng(2)
    x = np.zeros((400, 30))
    for row in x:
        row[[rng.integers(0, 4), 4 + min(25, int(rng.exponential(6)))]] = rng.random(2) < 0.9
    y = 50 + x @ rng.normal(0, 5, 30) + rng.normal(0, 1, 400)
    rows = [([int(j) for j in np.flatnonzero(row)], float(v)) for row, v in zip(x, y)]
    rows += [([0, 29], float("nan")), ([1], None)]
    effects, base = fit_effects(spark.createDataFrame(rows, "slots array<long>, y double").repartition(3), ridge=1.0)
    found = np.zeros(30)
    for r in effects.collect():
        found[r.slot] = r.effect
    centred = x - x.mean(axis=0)
    expected = np.linalg.solve(centred.T @ centred + np.eye(30), centred.T @ (y - y.mean()))
    assert np.allclose(found, expected, atol=1e-6)
    assert np.isclose(base, y.mean() - x.mean(axis=0) @ expected, atol=1e-6)


def test_no_rows(spark):
    effects, base = fit_effects(spark.createDataFrame([([1], None)], "slots array<long>, y double"))
    assert effects.count() == 0 and base == 0.0
