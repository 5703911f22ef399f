"""Outliers by robust covariance: flows whose measures don't fit together.

Distances are taken from the mean and covariance of a core of ordinary flows, the
half that lies closest together.  The core is found by concentration steps: fit
the core, measure all flows against the fit, keep the closest half, and repeat.
Each step makes the core denser, so the steps end.

There are many steps, and most move few flows into or out of the core.  So one pass
over all flows sums up those well inside and collects a bounded number around the
edge of the core.  Steps follow on these alone for as long as it is certain that no
other flow changes sides; then comes the next pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowvigil.operators.quantiles import cut_after, exact_quantile
from flowvigil.session import keep

MEASURES = ["BytesSent", "BytesReceived", "PacketsSent", "PacketsReceived", "Duration"]
FLAGGED_FROM = 0.95
MOST_STEPS = 500
EDGE = 100_000  # most flows around the edge of the core that are collected
EDGE_SHARE = 0.1
ACCURACY = 100_000
SAME_FIT = 1e-11


class CovarianceError(ValueError):
    """The measures do not vary enough to tell distances apart."""


def _medians(df: DataFrame, columns: dict[str, Column]) -> dict[str, float]:
    """The exact median of each named expression."""
    stacked = df.select(F.inline(F.array(*(F.struct(F.lit(k).alias("measure"), c.alias("value")) for k, c in columns.items()))))
    found = exact_quantile(stacked, "value", group_cols=["measure"], prob=0.5)
    return dict(zip(found["measure"], found["cutoff"], strict=True))


class Fit(NamedTuple):
    """A centre, and the triangular matrix that turns differences from it into distances."""

    centre: np.ndarray
    turn: np.ndarray

    def distance(self, values: list):
        """The squared distance of flows, given as columns or as arrays; both give the same numbers."""
        apart = [v - float(m) for v, m in zip(values, self.centre, strict=True)]
        total = None
        for i, row in enumerate(self.turn):
            turned = apart[0] * float(row[0])
            for a, w in zip(apart[1 : i + 1], row[1:], strict=False):
                turned = turned + a * float(w)
            total = turned * turned if total is None else total + turned * turned
        return total


class Sums(NamedTuple):
    """How many flows there are, and the sums of their differences from a centre and of the products of these."""

    n: int
    first: np.ndarray
    second: np.ndarray

    def fit(self, centre: np.ndarray) -> Fit:
        shift = self.first / self.n
        covariance = self.second / self.n - np.outer(shift, shift)
        spread = np.sqrt(np.maximum(np.diag(covariance), 0))
        if not spread.all() or np.linalg.eigvalsh(covariance / np.outer(spread, spread))[0] < 1e-12:
            raise CovarianceError("the covariance of the core is singular: some measures are constant or depend on others")
        return Fit(centre + shift, np.linalg.inv(np.linalg.cholesky(covariance)))


def _sums(flows: DataFrame, columns: list[str], centre: np.ndarray, *more: Column) -> tuple[Sums, list]:
    """The sums of the flows for which the column ``inside`` is true, and further aggregates of all."""
    apart = [F.when(F.col("inside"), F.col(c) - float(m)) for c, m in zip(columns, centre, strict=True)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    found = flows.agg(F.count_if("inside"), *map(F.sum, apart), *(F.sum(apart[i] * apart[j]) for i, j in pairs), *more).first()
    second = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, found[1 + len(columns) :], strict=False):
        second[i, j] = second[j, i] = value or 0.0
    return Sums(found[0], np.array([v or 0.0 for v in found[1 : 1 + len(columns)]]), second), list(found[1 + len(columns) + len(pairs) :])


def _same(a: Fit, b: Fit) -> bool:
    return all(np.allclose(x, y, rtol=SAME_FIT, atol=SAME_FIT * np.abs(y).max()) for x, y in zip(a, b, strict=True))


def _steps(scaled: DataFrame, columns: list[str], base: Fit, n: int, size: int) -> tuple[Fit, bool]:
    """Concentration steps from ``base``, at least one, and whether the core has stopped changing."""
    measured = scaled.withColumn("distance", base.distance([F.col(c) for c in columns]))
    width = min(EDGE_SHARE / 2, EDGE / 4 / n)
    ranks = [max(0.0, size / n - width), min(1.0, size / n + width)]
    low, high = measured.agg(F.percentile_approx("distance", ranks, ACCURACY)).first()[0]
    below, above = F.col("distance") < low, F.col("distance") > high
    inner, (nearest, farthest, edge) = _sums(
        measured.withColumn("inside", below), columns, base.centre,
        F.max(F.when(below, F.col("distance"))), F.min(F.when(above, F.col("distance"))), F.count_if(~below & ~above),
    )
    if edge > EDGE or not inner.n < size <= inner.n + edge:  # many equal distances
        value, last = cut_after(measured.select("row_id", "distance"), "distance", "row_id", size)
        core = (F.col("distance") < value) | ((F.col("distance") == value) & (F.col("row_id") <= last))
        fit = _sums(measured.withColumn("inside", core), columns, base.centre)[0].fit(base.centre)
        return fit, _same(fit, base)
    rows = measured.where(~below & ~above).select("row_id", *columns).toPandas()
    ids, values = rows["row_id"].to_numpy(), [rows[c].to_numpy() for c in columns]
    apart = np.stack(values, 1) - base.centre
    fit, core = base, None
    for _ in range(MOST_STEPS):
        distance = fit.distance(values)
        order = np.lexsort((ids, distance))[: size - inner.n]
        if core is not None:
            # no distance from the new fit can differ from the old one by more than this
            grown = np.linalg.svd(fit.turn @ np.linalg.inv(base.turn), compute_uv=False)
            moved, edge_at = np.linalg.norm(fit.turn @ (fit.centre - base.centre)), np.sqrt(distance[order[-1]])
            if not (
                (nearest is None or grown[0] * np.sqrt(nearest) + moved < edge_at * (1 - 1e-9))
                and (farthest is None or grown[-1] * np.sqrt(farthest) - moved > edge_at * (1 + 1e-9))
            ):
                return fit, _same(fit, base)
        new = np.sort(order)
        if core is not None and np.array_equal(new, core):
            return fit, True
        core = new
        own = apart[core]
        fit = Sums(size, inner.first + own.sum(0), inner.second + own.T @ own).fit(base.centre)
    return fit, False


def robust_outliers(clean: DataFrame, measures: list[str] = MEASURES, flagged_from: float = FLAGGED_FROM) -> DataFrame:
    """Each clean flow's squared distance from the core, and -1 for those above the quantile ``flagged_from``, else 1.

    The first core is the half of the flows closest to the medians, each measure
    scaled by its median absolute deviation.  Ties go to the smaller ``row_id``.
    Raises :class:`CovarianceError` if a measure hardly varies or the core is flat.
    """
    n = clean.count()
    if not n:
        return clean.select("row_id", F.lit(0.0).alias("distance"), F.lit(1).alias("prediction")).limit(0)
    size = -(-n // 2)
    middle = _medians(clean, {m: F.col(m) for m in measures})
    spread = _medians(clean, {m: F.abs(F.col(m) - F.lit(middle[m])) for m in measures})
    if flat := [m for m in measures if not spread[m]]:
        raise CovarianceError(f"the median absolute deviation is zero for {', '.join(flat)}")
    # distances are the same on any scale; on this one sums lose the least
    scaled = keep(
        clean.select("row_id", *((F.col(m) - F.lit(middle[m])) / F.lit(spread[m]) for m in measures)).toDF("row_id", *measures), "scaled-flows"
    )
    fit, done = Fit(np.zeros(len(measures)), np.eye(len(measures))), False
    for _ in range(MOST_STEPS):
        fit, done = _steps(scaled, measures, fit, n, size)
        if done:
            break
    measured = keep(scaled.select("row_id", fit.distance([F.col(m) for m in measures]).alias("distance")), "distances")
    cutoff = float(exact_quantile(measured, "distance", prob=flagged_from)["cutoff"].iloc[0])
    return measured.withColumn("prediction", F.when(F.col("distance") > F.lit(cutoff), -1).otherwise(1))
