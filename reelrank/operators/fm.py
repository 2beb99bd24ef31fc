"""Factorization-machine classifiers: scaling, scoring, loss, gradient and training.

Scoring and loss are array expressions evaluated row by row in the JVM and
averaged with Spark aggregates.  The exact mean gradient, which needs every
parameter for every row, is summed in each task with NumPy matrix products
before Spark adds the tasks' sums.  Model tables are small parameter tables
(one row per model).
Training takes full-batch steps along these gradients.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelrank.functions.fm import fm_raw, logistic_loss, positive_class, sigmoid
from reelrank.storage import written_once

MODEL_COLUMNS = ["w0", "w", "v"]


# ---------------------------------------------------------------- scaling

def fit_min_max(examples: DataFrame) -> DataFrame:
    """One row ``mins, maxs``: per-position feature bounds over ``examples``."""
    exploded = examples.select(F.posexplode("features").alias("pos", "x"))
    bounds = exploded.groupBy("pos").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    ordered = bounds.agg(F.array_sort(F.collect_list(F.struct("pos", "lo", "hi"))).alias("_b"))
    return ordered.select(F.transform("_b", lambda b: b["lo"]).alias("mins"),
                          F.transform("_b", lambda b: b["hi"]).alias("maxs"))


def apply_min_max(examples: DataFrame, bounds: DataFrame) -> DataFrame:
    """Scale each feature to ``(x − min) / (max − min)``; constant features become 0.

    Values outside the fitted range are not clipped.
    """
    def scale(x, i):
        lo, hi = F.col("mins")[i], F.col("maxs")[i]
        return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))

    return (examples.crossJoin(bounds.select("mins", "maxs"))
            .withColumn("features", F.transform("features", scale))
            .drop("mins", "maxs"))


def min_max_scale(examples: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Min-max scale ``examples`` with bounds fitted on ``fit_on`` (default: itself)."""
    bounds = fit_min_max(examples if fit_on is None else fit_on)
    return apply_min_max(examples, bounds).select(*examples.columns)


# ---------------------------------------------------------------- scoring

def _with_models(examples: DataFrame, models: DataFrame) -> DataFrame:
    return examples.crossJoin(models.select("model_id", *MODEL_COLUMNS))


def fm_predict(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Raw output, probability and class (``probability >= 0.5``) per model and example."""
    raw = fm_raw("features", "w0", "w", "v")
    return (_with_models(examples, models)
            .withColumn("raw", raw)
            .withColumn("probability", sigmoid("raw"))
            .withColumn("prediction", positive_class("probability"))
            .drop(*MODEL_COLUMNS))


def fm_accuracy(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: rows, misclassified rows and ``1 − errors / rows``."""
    scored = fm_predict(examples, models)
    return (scored.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("prediction") != F.col("label")).alias("n_errors"))
            .withColumn("accuracy", F.lit(1.0) - F.col("n_errors") / F.col("n_rows")))


def fm_log_loss(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Per model the mean of ``ln(1 + e^(−y·raw))`` with ``y = 2·label − 1``."""
    y = F.lit(2.0) * F.col("label") - F.lit(1.0)
    return (_with_models(examples, models)
            .select("model_id", logistic_loss(y, fm_raw("features", "w0", "w", "v")).alias("loss"))
            .groupBy("model_id").agg(F.avg("loss").alias("log_loss")))


class Parameters(NamedTuple):
    """One model as arrays: ``w0``, ``w`` (a value per feature) and ``v`` (a row of factors per feature)."""

    w0: float
    w: np.ndarray
    v: np.ndarray

    @classmethod
    def of(cls, row: Row) -> Parameters:
        w = np.array(row["w"], float)
        return cls(float(row["w0"]), w, np.array(row["v"], float).reshape(len(w), -1))

    def moved(self, step: np.ndarray) -> Parameters:
        """The parameters with ``step`` added, which is in the order of :meth:`gradient_sum`."""
        n = 1 + self.w.size
        return Parameters(self.w0 + step[0], self.w + step[1:n], self.v + step[n:].reshape(self.v.shape))

    def gradient_sum(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The summed gradient over examples ``x`` with labels ``y`` of -1 and 1: w0, w, then v row by row."""
        q, x2 = x @ self.v, x * x
        raw = self.w0 + x @ self.w + 0.5 * ((q * q).sum(axis=1) - (x2 @ (self.v * self.v)).sum(axis=1))
        with np.errstate(over="ignore"):
            g = (1.0 / (1.0 + np.exp(-(y * raw))) - 1.0) * y
        return np.concatenate([[g.sum()], x.T @ g, (x.T @ (g[:, None] * q) - self.v * (x2.T @ g)[:, None]).ravel()])


def _packed(examples: DataFrame) -> DataFrame:
    """``n_features, x, y``: the examples of a batch in one row, as the bytes of their features and of labels of -1 and 1.

    Training reads the examples again for every step; in this form a step costs
    little more than its arithmetic.  Examples with a null in them are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["features"])
            for length in pc.unique(lengths):
                part = batch.filter(pc.equal(lengths, length))
                y = 2.0 * part["label"].to_numpy() - 1.0
                yield pa.record_batch({"n_features": pa.array([length.as_py()], pa.int32()),
                                       "x": pa.array([part["features"].flatten().to_numpy().tobytes()], pa.binary()),
                                       "y": pa.array([y.tobytes()], pa.binary())})
    whole = examples.where(F.forall("features", lambda value: value.isNotNull()) & F.col("label").isNotNull())
    return (whole.select(F.col("features").cast("array<double>"), F.col("label").cast("double"))
            .mapInArrow(pack, "n_features int, x binary, y binary"))


def _gradient_sums(packed: DataFrame, models: list[Parameters]) -> DataFrame:
    """``model, n_rows, total``: each task's summed gradient of every model, and the number of examples in it.

    The parameters go to each task once, and a task sends back one array per model
    however many examples it reads.  An example with another number of features than
    the model has no defined output and adds nothing.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = [0.0] * len(models), [0] * len(models)
        for batch in batches:
            for length, *data in zip(*(batch[name] for name in ("n_features", "x", "y"))):
                x, y = (np.frombuffer(column.as_buffer()) for column in data)
                for i, model in enumerate(models):
                    if length.as_py() == len(model.w):
                        totals[i] = totals[i] + model.gradient_sum(x.reshape(len(y), -1), y)
                        counts[i] += len(y)
        seen = [i for i, n in enumerate(counts) if n]
        yield pa.record_batch({"model": pa.array(seen, pa.int32()), "n_rows": pa.array([counts[i] for i in seen], pa.int64()),
                               "total": pa.array([totals[i].tolist() for i in seen], pa.list_(pa.float64()))})
    return packed.mapInArrow(sums, "model int, n_rows long, total array<double>")


def _mean_gradients(packed: DataFrame, models: list[Parameters]) -> list[np.ndarray]:
    """The mean gradient of every model, 0 without examples; the driver adds one small array per task and model."""
    totals, counts = [np.zeros(1 + model.w.size + model.v.size) for model in models], [0] * len(models)
    for row in _gradient_sums(packed, models).collect():
        totals[row["model"]] += row["total"]
        counts[row["model"]] += row["n_rows"]
    return [total / max(n, 1) for total, n in zip(totals, counts)]


def fm_gradient(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Exact mean logistic-loss gradient, long form ``model_id, param, feature, factor, gradient``.

    Per example, with ``g = (σ(y·raw) − 1)·y``: ``∂w0 = g``, ``∂w_i = g·x_i``
    and ``∂v_if = g·(x_i·q_f − v_if·x_i²)``, averaged over the examples with a
    defined output.  ``models`` is a parameter table of a few rows.
    """
    rows = models.select("model_id", *MODEL_COLUMNS).collect()
    parameters = [Parameters.of(row) for row in rows]
    shapes = examples.sparkSession.createDataFrame(
        [(i, row["model_id"], *model.v.shape) for i, (row, model) in enumerate(zip(rows, parameters))],
        "model int, model_id long, n int, k int")
    entries = (_gradient_sums(_packed(examples), parameters)
               .select("model", "n_rows", F.posexplode("total").alias("pos", "value"))
               .groupBy("model", "pos").agg(F.sum("value").alias("value"), F.sum("n_rows").alias("n_rows"))
               .join(F.broadcast(shapes), "model")
               .withColumn("gradient", F.col("value") / F.col("n_rows")))
    pos, n, k = F.col("pos"), F.col("n"), F.col("k")
    v_index = pos - n - F.lit(1)
    null_int = F.lit(None).cast("int")
    param = F.when(pos == 0, F.lit("w0")).when(pos <= n, F.lit("w")).otherwise(F.lit("v"))
    feature = (F.when(pos == 0, null_int).when(pos <= n, (pos - 1).cast("int"))
               .otherwise(F.floor(v_index / k).cast("int")))
    factor = F.when(pos <= n, null_int).otherwise(F.pmod(v_index, k).cast("int"))
    return entries.select("model_id", param.alias("param"), feature.alias("feature"),
                          factor.alias("factor"), "gradient")


def fm_gradient_descent(examples: DataFrame, start: DataFrame, steps: int = 10,
                        learning_rate: float = 0.1) -> DataFrame:
    """Full-batch gradient descent from each model of ``start`` (rows ``model_id, w0, w, v``), with the final ``log_loss``.

    A step is one aggregation over the examples, which are written once in the
    form that the steps read.  Only the summed gradients come back, as many
    numbers as the models have parameters.
    """
    examples = written_once(examples.select("features", "label"), "descent-examples")
    packed = written_once(_packed(examples), "packed-examples")
    rows = start.select("model_id", *MODEL_COLUMNS).collect()
    models = [Parameters.of(row) for row in rows]
    for _ in range(steps):
        models = [model.moved(-learning_rate * mean) for model, mean in zip(models, _mean_gradients(packed, models))]
    final = examples.sparkSession.createDataFrame(
        [(row["model_id"], float(model.w0), model.w.tolist(), model.v.tolist()) for row, model in zip(rows, models)],
        "model_id long, w0 double, w array<double>, v array<array<double>>")
    return final.join(fm_log_loss(examples, final), "model_id")


# ---------------------------------------------------------------- training

#: Decay of the averaged gradients and of their squares, and what keeps the divisor from 0 (Kingma and Ba, *Adam*, ICLR 2015).
ADAM_DECAYS, ADAM_EPSILON = (0.9, 0.999), 1e-8


def fm_fit_sizes(examples: DataFrame, factors: list[int], step_size: float = 0.01, max_iter: int = 100,
                 seed: int = 1, init_std: float = 0.2, solver: str = "adamW") -> DataFrame:
    """Train a second-order FM (logistic loss, no regularisation) for each number of ``factors``: ``factors, w0, w, v``.

    All models are trained side by side: a step is one pass over the examples,
    which are written once as packed batches, and yields the exact mean gradient
    of every model.  Factors start from independent seeded normal draws, and the
    steps are those of MLlib's ``FMClassifier`` with the solvers ``adamW`` and ``gd``.
    """
    if solver not in ("adamW", "gd"):
        raise ValueError(f"unknown solver {solver!r}")
    spark = examples.sparkSession
    packed = written_once(_packed(examples), "packed-examples")
    widths = [row["n_features"] for row in packed.select("n_features").distinct().collect()]
    if len(widths) != 1:
        raise ValueError(f"examples must all have the same number of features, found {sorted(widths)}")
    models = []
    for k in factors:
        draws = spark._jvm.java.util.Random(seed)
        v = np.array([draws.nextGaussian() * init_std for _ in range(widths[0] * k)]).reshape(widths[0], k)
        models.append(Parameters(0.0, np.zeros(widths[0]), v))
    moments = [[np.zeros(1 + model.w.size + model.v.size) for _ in ADAM_DECAYS] for model in models]
    for i in range(1, max_iter + 1):
        for m, mean in enumerate(_mean_gradients(packed, models)):
            if solver == "gd":
                step = mean / np.sqrt(i)
            else:
                moments[m] = [decay * old + (1 - decay) * new for decay, old, new in zip(ADAM_DECAYS, moments[m], (mean, mean * mean))]
                first, second = (moment / (1 - decay ** i) for decay, moment in zip(ADAM_DECAYS, moments[m]))
                step = first / (np.sqrt(second) + ADAM_EPSILON)
            models[m] = models[m].moved(-step_size * step)
    return spark.createDataFrame([(k, float(model.w0), model.w.tolist(), model.v.tolist()) for k, model in zip(factors, models)],
                                 "factors int, w0 double, w array<double>, v array<array<double>>")


def fm_fit(examples: DataFrame, factors: int = 8, step_size: float = 0.01,
           max_iter: int = 100, seed: int = 1, init_std: float = 0.2,
           solver: str = "adamW") -> DataFrame:
    """Train one model as :func:`fm_fit_sizes` does and return ``w0, w, v``."""
    return fm_fit_sizes(examples, [factors], step_size, max_iter, seed, init_std, solver).drop("factors")


def holdout_report(examples: DataFrame, model: DataFrame) -> DataFrame:
    """``n_rows, accuracy, log_loss`` of one model over ``examples``, in one pass."""
    scored = fm_predict(examples, model.select(F.lit(0).cast("long").alias("model_id"), *MODEL_COLUMNS))
    y = F.lit(2.0) * F.col("label") - F.lit(1.0)
    return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                      F.avg(logistic_loss(y, F.col("raw"))).alias("log_loss"))


def holdout_accuracy(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Share of ``examples`` whose prediction equals the label, as ``holdout_accuracy``."""
    models = model.select(F.lit(0).cast("long").alias("model_id"), *MODEL_COLUMNS)
    return (fm_predict(examples, models)
            .agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))
                 .alias("holdout_accuracy")))
