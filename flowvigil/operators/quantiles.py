"""Exact and approximate quantiles of a score column, per group, at any scale.

``F.percentile`` is exact but holds every value of a group in one buffer.  The
exact quantile here brackets the wanted rank with ``percentile_approx`` (a
bounded sketch), counts each group's rows below and inside the bracket, and adds
up the rows of each distinct value inside it.  Equal values are counted before
they are shuffled, so ties cost nothing.  A bracket holds about
``2 * delta + 2 / accuracy`` of a group's rows; one holding more than
``MAX_BRACKET_ROWS`` is narrowed by a sketch over its own rows for as long as that
helps.  Should a sketch miss the wanted rank, the distinct values of the whole
group are added up, so the answer is always exact.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.functions.local import local_pandas

ACCURACY = 100_000
DELTA = 5e-5
_G = "_qgroup"
MAX_BROADCAST_GROUPS = 100_000
# A group's bracket with more rows than this is narrowed before its values are added up.
MAX_BRACKET_ROWS = 2_000_000
# and of a single rank, which is looked up again and again
RANKED_ROWS = 100_000


_BOUND_TYPES = {"lo": "double", "hi": "double", "k": "bigint", "r_lo": "bigint"}


def _bounds(spark, data: DataFrame, groups: list[str], plan: pd.DataFrame, cols: list[str]) -> DataFrame:
    """The plan's per-group bounds as a small table typed like the data's group columns."""
    types = dict(data.dtypes)
    schema = ", ".join([f"{g} {types[g]}" for g in groups] + [f"{c} {_BOUND_TYPES[c]}" for c in cols])
    return local_pandas(spark, plan, groups + cols, schema)


def _with_group(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, group_cols
    return df.withColumn(_G, F.lit(0)), [_G]


def exact_quantile(
    df: DataFrame,
    value_col: str,
    prob: float | None = None,
    group_cols: list[str] | tuple = (),
    probs: DataFrame | None = None,
    accuracy: int = ACCURACY,
    delta: float = DELTA,
) -> pd.DataFrame:
    """Linearly interpolated quantile per group, as a small pandas frame.

    ``prob`` is one probability for all groups, or ``probs`` is a small DataFrame of
    (group columns..., prob).  With a group's values sorted ascending s_0..s_(n-1) and
    q = prob * (n - 1), the result is s_floor(q) + frac(q) * (s_(floor(q)+1) - s_floor(q)).
    Returns columns: group columns, n, prob, cutoff.  Groups without values are absent.
    """
    spark = df.sparkSession
    user_groups = list(group_cols)
    data = df.select(*user_groups, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    data, groups = _with_group(data, user_groups)

    if probs is not None:
        ptab = probs.select(*groups, F.col("prob").cast("double")).toPandas()
    else:
        ptab = None
    distinct_p = sorted(set(float(p) for p in ptab["prob"])) if ptab is not None else [float(prob)]
    empty = pd.DataFrame(columns=user_groups + ["n", "prob", "cutoff"])
    if not distinct_p:
        return empty

    def brackets(width: float) -> pd.DataFrame:
        aggs = [F.count(F.lit(1)).alias("n")]
        for i, p in enumerate(distinct_p):
            pct = [max(0.0, p - width), min(1.0, p + width)]
            aggs.append(F.percentile_approx("_v", pct, accuracy).alias(f"_b{i}"))
        stats = data.groupBy(*groups).agg(*aggs).toPandas()
        if stats.empty:
            return stats
        stats = stats.merge(ptab, on=groups) if ptab is not None else stats.assign(prob=distinct_p[0])
        rows = []
        for _, r in stats.iterrows():
            n, p = int(r["n"]), float(r["prob"])
            b = r[f"_b{distinct_p.index(p)}"]
            q = p * (n - 1)
            k = int(math.floor(q))
            rows.append({**{g: r[g] for g in groups}, "n": n, "prob": p, "k": k, "frac": q - k,
                         "lo": float(b[0]), "hi": float(b[1])})
        return pd.DataFrame(rows)

    plan = brackets(delta)
    if plan.empty:
        return empty
    plan = _narrow(data, groups, plan, accuracy)
    results = []

    while not plan.empty:
        bounds = _bounds(spark, data, groups, plan, ["lo", "hi", "k", "r_lo"])
        # One row per group: broadcast it while that is small, so the rows never shuffle here.
        if len(plan) <= MAX_BROADCAST_GROUPS:
            bounds = F.broadcast(bounds)
        inside = data.join(bounds, groups).filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
        upto = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        picked = (
            inside.groupBy(*groups, "k", "r_lo", "_v")
            .agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_end", F.col("r_lo") + F.sum("_copies").over(upto))
            .filter((F.col("_end") > F.col("k")) & (F.col("_end") - F.col("_copies") <= F.col("k") + 1))
            .select(*groups, (F.col("_end") - F.col("_copies")).alias("_start"), "_end", "_v")
            .toPandas()
        )
        redo = []
        for idx, r in plan.iterrows():
            mask = pd.Series(True, index=picked.index)
            for g in groups:
                mask &= picked[g] == r[g]
            own, k = picked[mask], int(r["k"])
            at = [own.loc[(own["_start"] <= x) & (x < own["_end"]), "_v"] for x in (k, min(k + 1, int(r["n"]) - 1))]
            if len(at[0]) == 0 or len(at[1]) == 0:
                redo.append(idx)
                continue
            a, b = float(at[0].iloc[0]), float(at[1].iloc[0])
            results.append({**{g: r[g] for g in user_groups}, "n": int(r["n"]), "prob": float(r["prob"]),
                            "cutoff": a + float(r["frac"]) * (b - a)})
        plan = plan.loc[redo].reset_index(drop=True).assign(lo=-math.inf, hi=math.inf, r_lo=0)
    return pd.DataFrame(results, columns=user_groups + ["n", "prob", "cutoff"])


def _bracket_counts(data: DataFrame, groups: list[str], plan: pd.DataFrame) -> pd.DataFrame:
    """Rows below and inside each group's bracket, in one pass."""
    spark = data.sparkSession
    bounds = _bounds(spark, data, groups, plan, ["lo", "hi"])
    if len(plan) <= MAX_BROADCAST_GROUPS:
        bounds = F.broadcast(bounds)
    counts = (
        data.join(bounds, groups)
        .groupBy(*groups)
        .agg(
            F.count_if(F.col("_v") < F.col("lo")).alias("r_lo"),
            F.count_if((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))).alias("n_in"),
        )
        .toPandas()
    )
    return plan.drop(columns=[c for c in ("r_lo", "n_in") if c in plan.columns]).merge(counts, on=groups)


def _narrow(data: DataFrame, groups: list[str], plan: pd.DataFrame, accuracy: int) -> pd.DataFrame:
    """Counts for each bracket; brackets holding too many rows are re-sketched inside.

    Each sketch shrinks a bracket to a sliver of its rows, unless its ends are
    values with very many copies; such a bracket has few other rows and stays.
    """
    plan = _bracket_counts(data, groups, plan)
    fixed: set = set()
    while True:
        big = plan[(plan["n_in"] > MAX_BRACKET_ROWS) & (plan["lo"] < plan["hi"]) & ~plan.index.isin(fixed)]
        if big.empty:
            return plan
        for idx, r in big.iterrows():
            target = (int(r["k"]) - int(r["r_lo"])) / max(1, int(r["n_in"]) - 1)
            width = 4.0 / accuracy
            pct = [min(1.0, max(0.0, target - width)), max(0.0, min(1.0, target + width))]
            cond = (F.col("_v") >= F.lit(float(r["lo"]))) & (F.col("_v") <= F.lit(float(r["hi"])))
            for g in groups:
                cond = cond & (F.col(g) == F.lit(r[g]))
            lo, hi = data.filter(cond).agg(F.percentile_approx("_v", pct, accuracy)).first()[0]
            if (float(lo), float(hi)) == (r["lo"], r["hi"]):
                fixed.add(idx)
            plan.loc[idx, "lo"], plan.loc[idx, "hi"] = float(lo), float(hi)
        plan = _bracket_counts(data, groups, plan)


def approx_quantile(
    df: DataFrame,
    value_col: str,
    group_cols: list[str],
    probs: DataFrame,
    accuracy: int = 10_000,
) -> DataFrame:
    """``percentile_approx`` per group at the group's own probability, in one pass.

    ``probs`` is a small DataFrame of (group columns..., prob).  The sketch's rank
    error is at most n / accuracy, and the result is always one of the group's values.
    Returns group columns, n and approx.
    """
    ptab = probs.select(*group_cols, F.col("prob").cast("double")).toPandas()
    distinct_p = sorted(set(float(p) for p in ptab["prob"]))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, p in enumerate(distinct_p):
        aggs.append(F.percentile_approx(value_col, p, accuracy).alias(f"_a{i}"))
    stats = df.groupBy(*group_cols).agg(*aggs)
    joined = stats.join(probs.select(*group_cols, F.col("prob").cast("double")), group_cols)
    pick = F.lit(None).cast("double")
    for i, p in enumerate(distinct_p):
        pick = F.when(F.col("prob") == F.lit(p), F.col(f"_a{i}")).otherwise(pick)
    return joined.select(*group_cols, "n", pick.alias("approx"))


def value_at_rank(df: DataFrame, column: str, rank: int, accuracy: int = 10_000) -> tuple[object, int]:
    """The value at the 1-based ``rank`` of a column in ascending order, and how many rows lie below it.

    A sketch brackets the rank, and exact counts confirm the bracket.  It shrinks
    until few distinct values are left, so no task ever sorts the column.
    """
    rows = df.select(F.col(column).alias("_v")).where("_v is not null")
    low, high, below, inside = None, None, 0, rows
    while True:
        n = inside.count()
        if n <= RANKED_ROWS or low is not None and low == high:
            break
        at, width = (rank - below) / n, 4.0 / accuracy
        bounds = inside.agg(F.percentile_approx("_v", [max(0.0, at - width), min(1.0, at + width)], accuracy)).first()[0]
        counts = rows.agg(F.count_if(F.col("_v") < F.lit(bounds[0])), F.count_if(F.col("_v") <= F.lit(bounds[1]))).first()
        if not counts[0] < rank <= counts[1]:  # the sketch was off: search all that is left
            break
        if (low, high) == (bounds[0], bounds[1]):
            break
        (low, high), below = bounds, counts[0]
        inside = rows.where(F.col("_v").between(F.lit(low), F.lit(high)))
    upto = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        inside.groupBy("_v").agg(F.count(F.lit(1)).alias("_copies")).withColumn("_end", F.sum("_copies").over(upto) + F.lit(below))
    ).where((F.col("_end") >= rank) & (F.col("_end") - F.col("_copies") < rank)).first()
    return found["_v"], int(found["_end"] - found["_copies"])


def cut_after(df: DataFrame, column: str, id_col: str, k: int) -> tuple[object, object]:
    """The value and the id of the ``k``-th row by value, ties by smaller id."""
    value, below = value_at_rank(df, column, k)
    return value, value_at_rank(df.where(F.col(column) == F.lit(value)), id_col, k - below)[0]
