"""Factorization machine: fixed-weight scoring, loss, gradient, scaling and training."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import fm

MODEL = (1, 2, 0.1, [0.2, -0.4, 0.3], [[0.1, 0.2], [0.3, -0.1], [0.5, 0.4]])
EXAMPLES = [("a", 1.0, [1.0, 0.5, 0.0]), ("b", 0.0, [0.0, 1.0, 0.5]),
            ("c", 1.0, [0.5, 0.0, 1.0]), ("d", 0.0, [0.0, 0.0, 0.0])]
MODEL_DDL = "model_id long, factors int, w0 double, w array<double>, v array<array<double>>"
EXAMPLE_DDL = "row_id string, label double, features array<double>"


def _data(spark, models=(MODEL,)):
    return (spark.createDataFrame(EXAMPLES, EXAMPLE_DDL),
            spark.createDataFrame(list(models), MODEL_DDL))


def test_predict_fixed_weights(spark):
    examples, models = _data(spark)
    got = {r["row_id"]: r for r in fm.fm_predict(examples, models).collect()}
    for row_id, raw, prob, pred in [("a", 0.105, 0.526226, 1.0), ("b", -0.095, 0.476268, 0.0),
                                    ("c", 0.565, 0.637609, 1.0), ("d", 0.100, 0.524979, 1.0)]:
        assert got[row_id]["raw"] == pytest.approx(raw, abs=1e-6)
        assert got[row_id]["probability"] == pytest.approx(prob, abs=1e-6)
        assert got[row_id]["prediction"] == pred
    accuracy = fm.fm_accuracy(examples, models).first()
    assert (accuracy["n_rows"], accuracy["n_errors"]) == (4, 1)
    assert accuracy["accuracy"] == pytest.approx(0.75)


def test_log_loss_and_gradient(spark):
    examples, models = _data(spark)
    assert fm.fm_log_loss(examples, models).first()["log_loss"] == pytest.approx(0.620807, abs=1e-6)
    grad = {(r["param"], r["feature"], r["factor"]): r["gradient"]
            for r in fm.fm_gradient(examples, models).collect()}
    assert grad[("w0", None, None)] == pytest.approx(0.041270, abs=1e-6)
    for i, value in enumerate([-0.163742, 0.059845, -0.031064]):
        assert grad[("w", i, None)] == pytest.approx(value, abs=1e-6)
    expected_v = [[-0.040416, -0.012197], [0.023845, 0.011969], [0.013330, -0.015013]]
    for i, row in enumerate(expected_v):
        for f, value in enumerate(row):
            assert grad[("v", i, f)] == pytest.approx(value, abs=1e-6)


def test_gradient_ignores_rows_without_an_output(spark):
    # A row of the wrong length and a row with a null feature have no raw output.
    odd = [("e", 1.0, [1.0, 2.0]), ("f", 0.0, [1.0, None, 0.0])]
    examples = spark.createDataFrame(EXAMPLES + odd, EXAMPLE_DDL)
    models = spark.createDataFrame([MODEL, (2,) + MODEL[1:]], MODEL_DDL)
    grad = fm.fm_gradient(examples, models).collect()
    assert len(grad) == 2 * (1 + 3 + 3 * 2)
    for r in grad:
        if (r["param"], r["feature"], r["factor"]) == ("w0", None, None):
            assert r["gradient"] == pytest.approx(0.041270, abs=1e-6)


def test_gradient_matches_finite_differences(spark):
    examples, models = _data(spark)
    grad = fm.fm_gradient(examples, models)
    analytic = grad.where("param = 'v' AND feature = 1 AND factor = 0").first()["gradient"]
    eps = 1e-6
    bumped = list(MODEL)
    bumped[4] = [row[:] for row in MODEL[4]]
    bumped[4][1][0] += eps
    lower = list(MODEL)
    lower[4] = [row[:] for row in MODEL[4]]
    lower[4][1][0] -= eps
    up = fm.fm_log_loss(*_data(spark, [tuple(bumped)])).first()["log_loss"]
    down = fm.fm_log_loss(*_data(spark, [tuple(lower)])).first()["log_loss"]
    assert analytic == pytest.approx((up - down) / (2 * eps), abs=1e-6)


def test_zero_model_is_positive_at_half(spark):
    zero = (4, 2, 0.0, [0.0, 0.0, 0.0], [[0.0, 0.0]] * 3)
    examples, models = _data(spark, [zero])
    probabilities = {r["probability"] for r in fm.fm_predict(examples, models).collect()}
    predictions = {r["prediction"] for r in fm.fm_predict(examples, models).collect()}
    assert probabilities == {0.5} and predictions == {1.0}


def test_min_max_scale_without_clipping(spark):
    train = spark.createDataFrame([("r1", 1.0, [2.0, 7.0]), ("r2", 0.0, [6.0, 7.0])], EXAMPLE_DDL)
    scaled = {r["row_id"]: r["features"] for r in fm.min_max_scale(train).collect()}
    assert scaled == {"r1": [0.0, 0.0], "r2": [1.0, 0.0]}
    new = spark.createDataFrame([("r3", 1.0, [8.0, 7.0])], EXAMPLE_DDL)
    assert fm.min_max_scale(new, fit_on=train).first()["features"] == [1.5, 0.0]


def test_gradient_descent_lowers_loss(spark):
    examples, models = _data(spark)
    start = fm.fm_log_loss(examples, models).first()["log_loss"]
    result = fm.fm_gradient_descent(examples, models, steps=3, learning_rate=0.1).first()
    assert result["log_loss"] < start
    assert len(result["w"]) == 3 and len(result["v"]) == 3 and len(result["v"][0]) == 2


def test_gradient_descent_equals_numpy(spark):
    rng = np.random.default_rng(1)
    x, labels = rng.random((300, 4)), rng.integers(0, 2, 300).astype(float)
    rows = [(str(i), float(y), f.tolist()) for i, (y, f) in enumerate(zip(labels, x))]
    examples = spark.createDataFrame([*rows, ("short", 1.0, [1.0]), ("null", 0.0, [None] * 4)], EXAMPLE_DDL).repartition(7)
    w0, w, v = 0.1, rng.normal(size=4), rng.normal(size=(4, 3))
    start = spark.createDataFrame([(1, 3, w0, w.tolist(), v.tolist())], MODEL_DDL)
    y = 2 * labels - 1
    for _ in range(10):
        q = x @ v
        raw = w0 + x @ w + 0.5 * ((q ** 2).sum(1) - (x ** 2 @ v ** 2).sum(1))
        g = (1 / (1 + np.exp(-y * raw)) - 1) * y
        step = (np.mean(g), x.T @ g / 300, (x[:, :, None] * q[:, None] - v * x[:, :, None] ** 2).transpose(1, 2, 0) @ g / 300)
        w0, w, v = w0 - 0.1 * step[0], w - 0.1 * step[1], v - 0.1 * step[2]
    found = fm.fm_gradient_descent(examples, start, steps=10, learning_rate=0.1).first()
    assert found["w0"] == pytest.approx(w0, abs=1e-12)
    assert np.abs(np.array(found["w"]) - w).max() < 1e-12 and np.abs(np.array(found["v"]) - v).max() < 1e-12


def test_fit_learns_xor_and_agrees_with_mllib_scoring(spark):
    xor = spark.createDataFrame(
        [("x00", 0.0, [0.0, 0.0]), ("x01", 1.0, [0.0, 1.0]),
         ("x10", 1.0, [1.0, 0.0]), ("x11", 0.0, [1.0, 1.0])], EXAMPLE_DDL)
    model = fm.fm_fit(xor, factors=8, step_size=0.1, max_iter=100, seed=1)
    assert fm.holdout_accuracy(xor, model).first()["holdout_accuracy"] == 1.0
    params = model.first()
    assert len(params["v"]) == 2 and len(params["v"][0]) == 8
    assert len({round(params["v"][0][f], 9) for f in range(8)}) > 1
    scored = fm.fm_predict(xor, model.select(F.lit(0).cast("long").alias("model_id"), "w0", "w", "v"))
    for r in scored.collect():
        assert 0.0 <= r["probability"] <= 1.0
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-r["raw"])))


def test_fit_equals_mllib_in_one_pass_for_all_sizes(spark, monkeypatch):
    from pyspark.ml.classification import FMClassifier
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(3)
    x = rng.random((400, 3))
    rows = [(str(i), float(a * b > 0.3), [a, b, c]) for i, (a, b, c) in enumerate(x.tolist())]
    examples = spark.createDataFrame(rows, EXAMPLE_DDL).repartition(5)
    passes = []
    gradients = fm._mean_gradients
    monkeypatch.setattr(fm, "_mean_gradients", lambda packed, models: passes.append(len(models)) or gradients(packed, models))
    for solver in ("adamW", "gd"):
        found = {r["factors"]: r for r in fm.fm_fit_sizes(examples, [1, 4], 0.05, 12, 7, solver=solver).collect()}
        for k in (1, 4):
            expected = FMClassifier(factorSize=k, stepSize=0.05, maxIter=12, seed=7, initStd=0.2, tol=0.0, solver=solver).fit(
                examples.select(array_to_vector("features").alias("features"), "label"))
            assert found[k]["w0"] == pytest.approx(expected.intercept, abs=1e-9)
            assert found[k]["w"] == pytest.approx(expected.linear.toArray().tolist(), abs=1e-9)
            assert np.abs(np.array(found[k]["v"]) - expected.factors.toArray()).max() < 1e-9
    assert passes == [2] * 24
