"""A supervised detector: learn from labelled flows, score later ones.

Logistic regression over flow measures on a compressed scale, fitted to all
labelled rows by Newton's method.  Each step is one distributed sum over whole
numbers, which has the same result in any order, so the fitted model does not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.functions.columns import packet_size
from flowvigil.functions.shipping import ship_package
from flowvigil.operators.ordering import running_sums
from flowvigil.schema import MEASURE_COLUMNS

TRAINING_SHARE = 0.8
PENALTY = 1e-4
# about the inverse hyperbolic sine of the largest double
FARTHEST = 710.0
MOST_STEPS = 100
# sums are taken over multiples of 1 / PARTS
PARTS = 1 << 28


class TrainingError(ValueError):
    """The labelled rows cannot train a detector."""


def _features(flows: DataFrame) -> DataFrame:
    """Add each measure and the packet size as ``x_<name>``: nulls and NaN as 0, far values drawn in."""
    columns = {c: F.col(c) for c in MEASURE_COLUMNS} | {"PacketSize": packet_size()}
    known = {c: F.nanvl(F.coalesce(v.cast("double"), F.lit(0.0)), F.lit(0.0)) for c, v in columns.items()}
    return flows.withColumns(
        {f"x_{c}": F.signum(v) * F.least(F.asinh(F.abs(v)), F.lit(FARTHEST)) for c, v in known.items()}
    )


def split_time(flows: DataFrame, share: float = TRAINING_SHARE):
    """The smallest timestamp with at least ``share`` of the rows at or before it, None without rows."""
    n = flows.count()
    times = running_sums(flows.groupBy("timestamp").agg(F.count(F.lit(1)).alias("rows")), ["rows"], "timestamp")
    return times.filter(F.col("upto_rows") >= F.lit(share * n)).agg(F.min("timestamp")).first()[0]


def _means(rows: DataFrame, terms: Callable[[np.ndarray], list[np.ndarray]]) -> np.ndarray:
    """The mean of each term of the columns, the same for any order of the rows."""
    ship_package(rows.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                sums = [batch.num_rows, *(int(np.rint(t * PARTS).astype(np.int64).sum()) for t in terms(columns))]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums)], names=["term", "part"])

    parts = rows.mapInArrow(add_up, "term long, part long").groupBy("term")
    n, *sums = [int(r[1]) for r in sorted(parts.agg(F.sum(F.col("part").cast("decimal(20,0)"))).collect())]
    return np.array([s / (n * PARTS) for s in sums])


def _fit_weights(rows: DataFrame, names: list[str]) -> np.ndarray:
    """Weights of a constant and of ``names`` with the least penalised logistic loss on ``label``."""
    first = _means(rows.select(names), lambda x: [*x, *x**2])
    variance = first[len(names) :] - first[: len(names)] ** 2
    penalty = PENALTY * np.array([0.0, *np.where(variance > 1e-9, variance, 1.0)])
    size = len(penalty)
    low = np.tril_indices(size)

    def terms(columns: np.ndarray) -> list[np.ndarray]:
        loss, miss, spread, *x = columns
        x = [np.ones_like(loss), *x]
        return [loss, *(miss * v for v in x), *(spread * x[i] * x[j] for i, j in zip(*low, strict=True))]

    weights, kept, least = np.zeros(size), None, np.inf
    for _ in range(MOST_STEPS):
        u = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights[1:], names, strict=True)), F.lit(float(weights[0])))
        p = 1 / (1 + F.exp(-F.col("u")))
        loss = F.greatest("u", F.lit(0.0)) + F.log1p(F.exp(-F.abs("u"))) - F.col("label") * F.col("u")
        at = rows.withColumn("u", u).select(loss.alias("loss"), (p - F.col("label")).alias("miss"), (p * (1 - p)).alias("spread"), *names)
        value, *means = _means(at, terms)
        value += penalty @ weights**2 / 2
        if value > least + 1e-9:
            step = step / 2
        else:
            kept, least = weights, value
            slope = np.array(means[:size]) + penalty * weights
            curve = np.zeros((size, size))
            curve[low] = means[size:]
            curve = curve + np.tril(curve, -1).T + np.diag(penalty)
            step = np.linalg.lstsq(curve, slope, rcond=None)[0]
            if slope @ step < 1e-12:
                break
        weights = kept - step
    return kept


def fit_supervised(labelled: DataFrame) -> PipelineModel:
    """Fit on all rows with ``IsAnomaly``."""
    known = labelled.filter(F.col("IsAnomaly").isNotNull())
    if any(known.filter((F.col("IsAnomaly") == 1) == flag).isEmpty() for flag in (True, False)):
        raise TrainingError("training needs labelled rows of both classes, anomalies and normal flows")
    names = [f"x_{c}" for c in [*MEASURE_COLUMNS, "PacketSize"]]
    rows = _features(known).select(*names, (F.col("IsAnomaly") == 1).cast("double").alias("label")).persist()
    constant, *weights = _fit_weights(rows, names)
    rows.unpersist()
    terms = " + ".join([f"{constant!s}D", *(f"{w!s}D * `{c}`" for w, c in zip(weights, names, strict=True))])
    score = SQLTransformer(statement=f"SELECT *, 1 / (1 + exp(-({terms}))) AS anomaly_probability FROM __THIS__")
    return PipelineModel([score])


def score_supervised(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """``row_id, IsAnomaly, anomaly_probability`` for every flow, labelled or not."""
    return model.transform(_features(flows)).select("row_id", "IsAnomaly", "anomaly_probability")


def supervised_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 over the labelled rows, flagging probabilities from ``threshold`` on."""
    flagged, anomaly = F.col("anomaly_probability") >= threshold, F.col("IsAnomaly") == 1
    counts = scored.filter(F.col("IsAnomaly").isNotNull()).agg(
        F.count_if(flagged & anomaly).alias("tp"), F.count_if(flagged).alias("flagged"), F.count_if(anomaly).alias("anomalies")
    )
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return counts.select(
        ratio(F.col("tp"), F.col("flagged")).alias("precision"),
        ratio(F.col("tp"), F.col("anomalies")).alias("recall"),
        ratio(2 * F.col("tp"), F.col("flagged") + F.col("anomalies")).alias("f1"),
    )
