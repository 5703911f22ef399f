"""The isolation forest as a ``pyspark.ml`` estimator, for use in ML pipelines.

``IsolationForestDetector(featureCols=[...]).fit(df)`` grows the forest and fixes
the contamination cutoff on the training rows; the fitted model's ``transform``
adds ``raw_score``, ``anomaly_score`` (raw minus cutoff) and ``prediction``
(-1 when the anomaly score is negative, else 1) to any DataFrame with the same
feature columns.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.operators import iforest
from flowvigil.schema import CONTAMINATION, MAX_SAMPLES, MODEL_FEATURES, N_TREES, SEED


class _DetectorParams(Params):
    featureCols = Param(Params._dummy(), "featureCols", "feature columns", TypeConverters.toListString)
    idCol = Param(Params._dummy(), "idCol", "unique row id column", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxSamples = Param(Params._dummy(), "maxSamples", "rows drawn per tree", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    contamination = Param(Params._dummy(), "contamination", "expected anomaly share", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(featureCols=list(MODEL_FEATURES), idCol="row_id", numTrees=N_TREES,
                         maxSamples=MAX_SAMPLES, seed=SEED, contamination=CONTAMINATION)


class IsolationForestDetector(Estimator, _DetectorParams):
    """Estimator: grows the forest and fits the contamination cutoff."""

    @keyword_only
    def __init__(self, *, featureCols=None, idCol=None, numTrees=None, maxSamples=None, seed=None,
                 contamination=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "IsolationForestDetectorModel":
        model, cutoff = iforest.fit_with_cutoff(
            dataset,
            self.getOrDefault("featureCols"),
            self.getOrDefault("numTrees"),
            self.getOrDefault("maxSamples"),
            self.getOrDefault("seed"),
            self.getOrDefault("contamination"),
            self.getOrDefault("idCol"),
        )
        fitted = IsolationForestDetectorModel(model, cutoff)
        return self._copyValues(fitted)


class IsolationForestDetectorModel(Model, _DetectorParams):
    """Fitted forest plus cutoff; ``transform`` scores and flags rows."""

    def __init__(self, forest: iforest.IsolationForestModel | None = None, cutoff: float = 0.0):
        super().__init__()
        self.forest = forest
        self.cutoff = float(cutoff)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.forest.score(dataset)
        anomaly = F.col("raw_score") - F.lit(self.cutoff)
        return scored.withColumn("anomaly_score", anomaly).withColumn(
            "prediction", F.when(anomaly < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")
        )
