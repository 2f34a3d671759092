"""Boosted regression trees predicting an aircraft's mean speed.

Features are bound by name through the pipeline's assembler, so the stored model keeps
its feature list. Training drops incomplete rows; scoring fills a missing feature with
its median over the rows being scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.features import impute_with, with_flight_features
from skytrace.operators.quantiles import medians
from skytrace.schemas import VELOCITY_FEATURES, VELOCITY_TARGET

MIN_ROWS = 100
#: Features are split between so many bins of about equal size.
BINS = 32
#: Rows with the same bins are folded into so many groups.
GROUPS = 10


@dataclass
class VelocityFit:
    model: PipelineModel | None
    training_rows: int
    test_predictions: DataFrame | None
    r2: float | None


def velocity_trees(max_iter: int = 200, max_depth: int = 4, step_size: float = 0.05, subsampling_rate: float = 0.8,
                   seed: int = 42, checkpoint_interval: int = 10) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=VELOCITY_TARGET, predictionCol="prediction", weightCol="weight",
                        maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, maxBins=BINS,
                        subsamplingRate=subsampling_rate, seed=seed, lossType="squared",
                        checkpointInterval=checkpoint_interval)


def folded_rows(rows: DataFrame, binned: list[str]) -> DataFrame:
    """Rows whose features lie in the same bins as a few groups, with their mean speed and their number as weight."""
    # Cast columns carry no notes, so the trees take the bins for ordered numbers and not for categories.
    ordered = [F.col(name).cast("double").alias(name) for name in binned]
    return (rows.groupBy(*ordered, F.pmod(F.xxhash64("id"), F.lit(GROUPS)).alias("part"))
            .agg(F.avg(VELOCITY_TARGET).alias(VELOCITY_TARGET), F.count("*").cast("double").alias("weight")))


def fit_trees(train: DataFrame, features: list[str], **params) -> PipelineModel:
    """Boosted trees over binned features.

    Trees split features between bins only, so they can't tell rows apart whose features all lie in
    the same bins. Folding such rows gives the same splits and leaves for squared loss, and the work
    for a tree is bounded by the number of groups however many rows there are. A tree leaves
    out whole groups where it would leave out rows.
    """
    binned = [f"{name}_bin" for name in features]
    bins = QuantileDiscretizer(inputCols=features, outputCols=binned, numBuckets=BINS, relativeError=0.001).fit(train)
    assembler = VectorAssembler(inputCols=binned, outputCol="features", handleInvalid="error")
    groups = folded_rows(bins.transform(train), binned).repartition(train.sparkSession.sparkContext.defaultParallelism)
    return PipelineModel([bins, assembler, velocity_trees(**params).fit(assembler.transform(groups))])


def fit_velocity_model(split_rows: DataFrame, features: list[str] | None = None,
                       **params) -> VelocityFit:
    """Fit on the train split of complete rows; predictions and R² on the test split.

    ``split_rows`` are training rows with ``complete_velocity`` and ``split``. Below
    ``MIN_ROWS`` complete rows the model is skipped.
    """
    features = features or VELOCITY_FEATURES
    rows = with_flight_features(split_rows.filter("complete_velocity")).select(
        "id", "split", VELOCITY_TARGET, *features).persist()
    n = rows.count()
    if n < MIN_ROWS:
        rows.unpersist()
        return VelocityFit(None, n, None, None)
    model = fit_trees(rows.filter(F.col("split") == "train"), features, **params)
    test = model.transform(rows.filter(F.col("split") == "test")).select(
        "id", F.col(VELOCITY_TARGET).alias("actual"), "prediction")
    r2 = r_squared(test)
    rows.unpersist()
    return VelocityFit(model, n, test, r2)


def r_squared(pairs: DataFrame, actual: str = "actual", predicted: str = "prediction") -> float | None:
    err = F.col(actual) - F.col(predicted)
    row = pairs.agg(F.sum(err * err).alias("sse"), F.var_pop(actual).alias("v"),
                    F.count(F.lit(1)).alias("n")).first()
    if not row["n"] or not row["v"]:
        return None
    return 1.0 - row["sse"] / (row["v"] * row["n"])


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Impurity importance per feature (summing to 1), ascending."""
    features = model.stages[0].getInputCols()
    imp = model.stages[-1].featureImportances.toArray()
    return sorted(zip(features, [float(x) for x in imp]), key=lambda p: (p[1], p[0]))


def predict_velocity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One prediction per row; null features take the median over ``rows``."""
    features = model.stages[0].getInputCols()
    f = with_flight_features(rows.drop("predicted_velocity", "prediction"))
    filled = impute_with(f, medians(f, features))
    return model.transform(filled).withColumnRenamed("prediction", "predicted_velocity")


def predict_observations(model: PipelineModel, staged: DataFrame) -> DataFrame:
    """One predicted speed per staged observation, beside the features it was made from.

    An absent altitude, heading or vertical rate takes the median over ``staged``. Staged rows
    have no ground counts, so their ground ratio is 0, and their speed comes from ``velocity``.
    """
    own = ["baro_altitude", "true_track", "vertical_rate"]
    rows = staged.select("id", *(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in own),
                         F.lit(0.0).alias("on_ground_ratio"), (F.col("velocity") * 3.6).alias(VELOCITY_TARGET))
    return (model.transform(impute_with(rows, medians(rows, own)))
            .select("id", *own, "on_ground_ratio", VELOCITY_TARGET, F.col("prediction").alias("predicted_velocity")))
