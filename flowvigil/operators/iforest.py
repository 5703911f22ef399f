"""A distributed, seeded Isolation Forest (Liu, Ting and Zhou, ICDM 2008).

Fitting
  Every draw is repeatable and independent of partitioning and works alike at
  every input size.  Each tree draws ``psi = min(max_samples, n)`` rows without
  replacement.  A row enters a tree's draw with chance p, slightly more than
  psi / n, by hashes of (seed, tree, id); the draw keeps the psi rows with the
  smallest second hash.  One hash per row finds the first tree that the row
  enters, so rows that enter none cost nothing more.  If a tree comes up short,
  p is doubled and the step repeated.
  Trees grow in ``applyInPandas`` groups, level by level with NumPy, with random
  choices from a generator seeded by (seed, tree), and come back as packed arrays.

Scoring
  The forest's size depends on the parameters only (at most ``trees * (2 psi - 1)``
  nodes), never on n.  It is broadcast once and a vectorised pandas UDF walks whole
  Arrow batches through one tree at a time, branch-free.  If the packed forest
  exceeds ``max_broadcast_bytes`` it is split into chunks of trees that are
  broadcast and applied one after another, with the partial path sums
  checkpointed in between.

Score
  Path length h = leaf depth + c(leaf size), c(1) = 0, c(2) = 1,
  c(m) = 2 (ln(m - 1) + Euler's gamma) - 2 (m - 1) / m, and
  raw_score = -2 ** (-mean(h) / c(psi)), in [-1, 0); lower is more anomalous.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowvigil.functions.shipping import ship_package
from flowvigil.schema import CONTAMINATION, MAX_SAMPLES, N_TREES, SEED

EULER_GAMMA = 0.5772156649015329
_U53 = float(1 << 53)


def average_path_length(m):
    """c(m): mean path length of an unsuccessful search in a binary search tree of m rows."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def max_depth_for(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


# -- tree building (runs on executors, one tree per call) --------------------------------
def build_tree(x: np.ndarray, psi: int, seed: int, tree_id: int):
    """Grow one isolation tree on the sample ``x`` (rows already in a fixed order).

    Returns arrays (feature, threshold, left, right, value); leaves have feature -1
    and value = depth + c(size).  The last item is the depth of the deepest leaf.
    """
    m = x.shape[0]
    limit = max_depth_for(psi)
    rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, int(tree_id) & 0xFFFFFFFF])
    n_nodes = 1
    rows = np.arange(m)
    node_of_row = np.zeros(m, dtype=np.int64)
    feat_all = np.full(1, -1, dtype=np.int32)
    thr_all = np.zeros(1)
    left_all = np.full(1, -1, dtype=np.int32)
    right_all = np.full(1, -1, dtype=np.int32)
    value_all = np.zeros(1)
    depth = 0
    while rows.size:
        order = np.argsort(node_of_row, kind="stable")
        rows = rows[order]
        node_of_row = node_of_row[order]
        nodes, starts, counts = np.unique(node_of_row, return_index=True, return_counts=True)
        xs = x[rows]
        mins = np.minimum.reduceat(xs, starts, axis=0)
        maxs = np.maximum.reduceat(xs, starts, axis=0)
        nonconst = maxs > mins
        can_split = (counts > 1) & nonconst.any(axis=1) & (depth < limit)
        leaves = nodes[~can_split]
        value_all[leaves] = depth + average_path_length(counts[~can_split])
        split_nodes = nodes[can_split]
        k = split_nodes.size
        if k == 0:
            break
        nc = nonconst[can_split]
        r_feat = rng.random(k)
        r_thr = rng.random(k)
        which = np.floor(r_feat * nc.sum(axis=1)).astype(np.int64)
        f = np.argmax(np.cumsum(nc, axis=1) > which[:, None], axis=1)
        lo = mins[can_split, f]
        hi = maxs[can_split, f]
        t = lo + r_thr * (hi - lo)
        t = np.where(t >= hi, np.nextafter(hi, -np.inf), t)
        new_ids = n_nodes + np.arange(2 * k)
        n_nodes += 2 * k
        feat_all = np.concatenate([feat_all, np.full(2 * k, -1, dtype=np.int32)])
        thr_all = np.concatenate([thr_all, np.zeros(2 * k)])
        left_all = np.concatenate([left_all, np.full(2 * k, -1, dtype=np.int32)])
        right_all = np.concatenate([right_all, np.full(2 * k, -1, dtype=np.int32)])
        value_all = np.concatenate([value_all, np.zeros(2 * k)])
        feat_all[split_nodes] = f
        thr_all[split_nodes] = t
        left_all[split_nodes] = new_ids[0::2]
        right_all[split_nodes] = new_ids[1::2]
        # Move the rows of split nodes to their children; rows of leaves are done.
        slot = np.full(n_nodes, -1, dtype=np.int64)
        slot[split_nodes] = np.arange(k)
        row_slot = slot[node_of_row]
        keep = row_slot >= 0
        rows = rows[keep]
        row_slot = row_slot[keep]
        go_left = x[rows, f[row_slot]] <= t[row_slot]
        node_of_row = np.where(go_left, new_ids[0::2][row_slot], new_ids[1::2][row_slot])
        depth += 1
    return feat_all, thr_all, left_all, right_all, value_all, depth


FOREST_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("sample_rows", T.LongType()),
        T.StructField("deepest", T.IntegerType()),
        T.StructField("feature", T.BinaryType()),
        T.StructField("threshold", T.BinaryType()),
        T.StructField("left", T.BinaryType()),
        T.StructField("right", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def _tree_arrays_row(tree_id: int, sample_rows: int, arrays) -> dict:
    f, t, lft, rgt, val, deepest = arrays
    return {
        "tree_id": tree_id,
        "sample_rows": sample_rows,
        "deepest": deepest,
        "feature": f.astype(np.int32).tobytes(),
        "threshold": t.astype(np.float64).tobytes(),
        "left": lft.astype(np.int32).tobytes(),
        "right": rgt.astype(np.int32).tobytes(),
        "value": val.astype(np.float64).tobytes(),
    }


def _fit_sampled_fn(features: list[str], psi: int, seed: int, id_col: str):
    """Group = one tree's candidate rows; keep the psi smallest draws and grow the tree."""

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values(["_u", id_col], kind="mergesort").head(psi)
        pdf = pdf.sort_values(id_col, kind="mergesort")
        x = pdf[features].to_numpy(dtype=np.float64)
        return pd.DataFrame([_tree_arrays_row(tree_id, len(pdf), build_tree(x, psi, seed, tree_id))])

    return fit_group


# -- scoring (runs on executors) ----------------------------------------------------------
def prepare_walk(forest: dict) -> dict:
    """Arrays for a branch-free walk: leaves loop to themselves behind an infinite threshold.

    Inner nodes keep their feature and threshold and send ``x > threshold`` to
    ``left + 1`` (children are stored next to each other); a leaf has threshold +inf
    and ``left`` pointing at itself, so every row can take the same number of steps.
    """
    feat = forest["feature"].astype(np.int64)
    leaf = feat < 0
    ids = np.arange(feat.size)
    left = np.asarray(forest["left"], dtype=np.int64)
    right = np.asarray(forest["right"], dtype=np.int64)
    if not np.array_equal(right[~leaf], left[~leaf] + 1):
        raise ValueError("children must be stored next to each other")
    return {
        "w_feature": np.where(leaf, 0, feat).astype(np.intp),
        "w_threshold": np.where(leaf, np.inf, forest["threshold"]),
        "w_left": np.where(leaf, ids, left).astype(np.intp),
    }


def path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Sum over the forest's trees of each row's path length h.

    One tree at a time, so the tree's node arrays stay in cache while a whole batch
    of rows walks it level by level.
    """
    roots = forest["roots"]
    m = x.shape[0]
    if m == 0 or roots.size == 0:
        return np.zeros(m)
    if "w_feature" not in forest:
        forest = {**forest, **prepare_walk(forest)}
    feat, thr, left, value = forest["w_feature"], forest["w_threshold"], forest["w_left"], forest["value"]
    xs = np.ascontiguousarray(x.T)
    rows = np.arange(m)
    total = np.zeros(m)
    for root in roots:
        idx = np.full(m, root, dtype=np.intp)
        for _ in range(forest["max_depth"] + 1):
            idx = left[idx] + (xs[feat[idx], rows] > thr[idx])
        total += value[idx]
    return total


def _pack(trees: pd.DataFrame) -> dict:
    trees = trees.sort_values("tree_id")
    feats, thrs, lefts, rights, vals, roots = [], [], [], [], [], []
    offset = 0
    for _, r in trees.iterrows():
        f = np.frombuffer(r["feature"], dtype=np.int32)
        lft = np.frombuffer(r["left"], dtype=np.int32).astype(np.int64)
        rgt = np.frombuffer(r["right"], dtype=np.int32).astype(np.int64)
        feats.append(f)
        thrs.append(np.frombuffer(r["threshold"], dtype=np.float64))
        lefts.append(np.where(lft >= 0, lft + offset, -1))
        rights.append(np.where(rgt >= 0, rgt + offset, -1))
        vals.append(np.frombuffer(r["value"], dtype=np.float64))
        roots.append(offset)
        offset += f.size
    return {
        "feature": np.concatenate(feats) if feats else np.zeros(0, np.int32),
        "threshold": np.concatenate(thrs) if thrs else np.zeros(0),
        "left": np.concatenate(lefts) if lefts else np.zeros(0, np.int64),
        "right": np.concatenate(rights) if rights else np.zeros(0, np.int64),
        "value": np.concatenate(vals) if vals else np.zeros(0),
        "roots": np.asarray(roots, dtype=np.int64),
    }


def _packed_bytes(forest: dict) -> int:
    return int(sum(v.nbytes for v in forest.values() if isinstance(v, np.ndarray)))


@dataclass
class IsolationForestModel:
    """A fitted forest: packed trees plus the settings needed to score."""

    features: list[str]
    trees: pd.DataFrame
    psi: int
    n_trees: int
    max_depth: int
    seed: int
    cutoff: float | None = None

    @property
    def node_count(self) -> int:
        return int(sum(len(b) // 4 for b in self.trees["feature"]))

    def packed(self, tree_ids=None) -> dict:
        trees = self.trees if tree_ids is None else self.trees[self.trees["tree_id"].isin(tree_ids)]
        forest = _pack(trees)
        walk = prepare_walk(forest)
        # Only what the walk reads is shipped to executors.
        return {"roots": forest["roots"], "value": forest["value"], "max_depth": self.max_depth, **walk}

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per tree: rows it grew on, nodes, leaves and deepest leaf."""
        rows = []
        for r in self.trees.sort_values("tree_id").itertuples():
            feat = np.frombuffer(r.feature, dtype=np.int32)
            rows.append((int(r.tree_id), int(r.sample_rows), int(feat.size), int((feat < 0).sum()), int(r.deepest)))
        from flowvigil.functions.local import local_table

        return local_table(
            spark, rows, "tree_id int, sample_rows bigint, node_count int, leaf_count int, max_leaf_depth int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the forest as Parquet: one row per tree plus its settings and cutoff."""
        meta = {"features": self.features, "psi": self.psi, "n_trees": self.n_trees,
                "max_depth": self.max_depth, "seed": self.seed, "cutoff": self.cutoff}
        rows = self.trees.to_dict("records")
        spark.createDataFrame(rows, FOREST_SCHEMA).write.mode("errorifexists").parquet(f"{path}/trees")
        spark.createDataFrame([(json.dumps(meta),)], "settings string").write.mode("errorifexists").parquet(
            f"{path}/settings"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.parquet(f"{path}/settings").first()["settings"])
        trees = spark.read.parquet(f"{path}/trees").toPandas()
        expected = int(meta["n_trees"]) if meta["psi"] else 0
        if len(trees) != expected:
            raise ValueError(f"the forest in {path} has {len(trees)} trees, its settings say {expected}")
        for c in ("feature", "threshold", "left", "right", "value"):
            trees[c] = trees[c].map(bytes)
        return IsolationForestModel(meta["features"], trees, int(meta["psi"]), int(meta["n_trees"]),
                                    int(meta["max_depth"]), int(meta["seed"]), meta.get("cutoff"))

    def _broadcast(self, spark: SparkSession, tree_ids=None):
        """The packed trees as a broadcast variable, made once per set of trees."""
        key = None if tree_ids is None else tuple(tree_ids)
        cache = self.__dict__.setdefault("_broadcasts", {})
        if key not in cache:
            cache[key] = spark.sparkContext.broadcast(self.packed(tree_ids))
        return cache[key]

    def _path_sum_udf(self, spark: SparkSession, tree_ids=None):
        ship_package(spark)
        bc = self._broadcast(spark, tree_ids)

        @F.pandas_udf(T.DoubleType())
        def path_sum(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=0.0) for c in cols])
            return pd.Series(path_lengths(x, bc.value))

        return path_sum

    def score(
        self,
        df: DataFrame,
        output_col: str = "raw_score",
        max_broadcast_bytes: int = 512 * 1024 * 1024,
    ) -> DataFrame:
        """Append ``raw_score`` to every row; nulls in features count as 0."""
        spark = df.sparkSession
        cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.features]
        c_psi = float(average_path_length([self.psi])[0])
        total = self.n_trees * c_psi
        size = _packed_bytes(self.packed())
        if size <= max_broadcast_bytes:
            h = self._path_sum_udf(spark)(*cols)
            out = df.withColumn("_hsum", h)
        else:
            from flowvigil.session import ensure_checkpoint_dir

            ensure_checkpoint_dir(spark)
            per_tree = max(1, size // max(1, self.n_trees))
            chunk = max(1, int(max_broadcast_bytes // per_tree))
            ids = sorted(int(t) for t in self.trees["tree_id"])
            out = df.withColumn("_hsum", F.lit(0.0))
            for i in range(0, len(ids), chunk):
                h = self._path_sum_udf(spark, ids[i : i + chunk])(*cols)
                out = out.withColumn("_hsum", F.col("_hsum") + h).checkpoint()
        if total > 0:
            score = -F.pow(F.lit(2.0), -F.col("_hsum") / F.lit(total))
        else:
            score = F.lit(-0.5)
        return out.withColumn(output_col, score).drop("_hsum")


class IsolationForest:
    """Estimator: ``IsolationForest(features).fit(df)`` gives an :class:`IsolationForestModel`.

    ``df`` needs a unique, non-null id column (``id_col``) and the feature columns;
    null features count as 0.
    """

    def __init__(
        self,
        features: list[str],
        n_trees: int = N_TREES,
        max_samples: int = MAX_SAMPLES,
        seed: int = SEED,
        id_col: str = "row_id",
        oversample: float = 4.0,
    ):
        self.features = list(features)
        self.n_trees = int(n_trees)
        self.max_samples = int(max_samples)
        self.seed = int(seed)
        self.id_col = id_col
        self.oversample = oversample

    def _uniform(self, tree: "F.Column") -> "F.Column":
        h = F.xxhash64(F.lit(self.seed), tree, F.col(self.id_col))
        return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_U53)

    def draws(self, x: DataFrame, p: float) -> DataFrame:
        """The rows that enter each tree's draw with chance ``p``: ``tree_id``, ``_u`` and the row.

        The first tree of a row follows a geometric law, and each later tree takes
        it by a hash of its own; together that is an independent chance per tree.
        """
        first = F.lit(0)
        if p < 1.0:
            first = F.floor(F.log1p(-self._uniform(F.lit(-1))) / F.lit(math.log1p(-p))).cast("int")
        last = F.lit(self.n_trees - 1)
        entered = x.withColumn("_first", first).filter(F.col("_first") <= last)
        return (
            entered.select(F.explode(F.sequence("_first", last)).alias("tree_id"), "*")
            .filter((F.col("tree_id") == F.col("_first")) | (self._uniform(F.col("tree_id")) < F.lit(p)))
            .withColumn("_u", self._uniform(F.col("tree_id") + F.lit(self.n_trees)))
            .drop("_first")
        )

    def fit(self, df: DataFrame) -> IsolationForestModel:
        ship_package(df.sparkSession)
        x = df.select(
            F.col(self.id_col),
            *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in self.features],
        )
        n = x.count()
        psi = int(min(self.max_samples, n))
        depth = max_depth_for(psi)
        if n == 0:
            empty = pd.DataFrame({f.name: [] for f in FOREST_SCHEMA.fields})
            return IsolationForestModel(self.features, empty, 0, self.n_trees, depth, self.seed)
        p = min(1.0, (psi + self.oversample * math.sqrt(psi) + 16.0) / n)
        fit_group = _fit_sampled_fn(self.features, psi, self.seed, self.id_col)
        while True:
            # Tree building is CPU-bound: keep the trees spread over many small tasks
            # (an explicit repartition is never coalesced), each holding whole trees.
            drawn = self.draws(x, p).repartition(max(1, self.n_trees), "tree_id")
            trees = drawn.groupBy("tree_id").applyInPandas(fit_group, FOREST_SCHEMA).toPandas()
            if p >= 1.0 or (len(trees) == self.n_trees and (trees["sample_rows"] == psi).all()):
                break
            p = min(1.0, 2.0 * p)
        return IsolationForestModel(self.features, trees, psi, self.n_trees, depth, self.seed)


def predict(
    scored: DataFrame,
    contamination: float = CONTAMINATION,
    raw_col: str = "raw_score",
) -> DataFrame:
    """Attach ``anomaly_score`` (raw minus the exact contamination quantile) and ``prediction``.

    A row is flagged (-1) when its anomaly_score is strictly negative.
    """
    from flowvigil.operators.quantiles import exact_quantile
    from flowvigil.session import keep

    # Score once: the cutoff passes and all later steps read the stored scores.
    scored = keep(scored, "scores")
    q = exact_quantile(scored, raw_col, prob=contamination)
    cutoff = float(q["cutoff"].iloc[0]) if len(q) else 0.0
    return scored.withColumn("anomaly_score", F.col(raw_col) - F.lit(cutoff)).withColumn(
        "prediction", F.when(F.col("anomaly_score") < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")
    )


def fit_with_cutoff(
    df: DataFrame,
    features: list[str],
    n_trees: int = N_TREES,
    max_samples: int = MAX_SAMPLES,
    seed: int = SEED,
    contamination: float = CONTAMINATION,
    id_col: str = "row_id",
) -> tuple[IsolationForestModel, float]:
    """Fit a forest and the contamination cutoff of its raw scores on the training rows.

    New rows are then flagged by ``raw_score - cutoff < 0`` without refitting.
    """
    from flowvigil.operators.quantiles import exact_quantile
    from flowvigil.session import keep

    model = IsolationForest(features, n_trees, max_samples, seed, id_col).fit(df)
    scored = keep(model.score(df.select(id_col, *features)).select("raw_score"), "scores")
    q = exact_quantile(scored, "raw_score", prob=contamination)
    model.cutoff = float(q["cutoff"].iloc[0]) if len(q) else 0.0
    return model, model.cutoff
