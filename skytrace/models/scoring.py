"""Applying the stored models to rows, and writing their results back onto the rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.models.clustering import FlightClusterModel
from skytrace.models.isolation_forest import IsolationForestModel, normalized_scores
from skytrace.operators.features import impute_with, with_flight_features
from skytrace.operators.quantiles import medians

SCORE_COLUMNS = ["predicted_velocity", "anomaly_score", "cluster_id"]


def score_rows(rows: DataFrame, velocity, clusterer: FlightClusterModel,
               forest: IsolationForestModel, normalize: str = "batch") -> DataFrame:
    """Speed prediction, cluster label and anomaly score for every row.

    Missing model inputs take their median over ``rows``. ``normalize='batch'`` rescales
    raw anomaly scores min-max over these rows; ``'stored'`` uses the forest's training
    range, clamped to [0, 1], for rows that arrive a few at a time.
    """
    f = with_flight_features(rows.drop(*SCORE_COLUMNS, "raw_score"))
    needed = sorted(set(velocity.stages[0].getInputCols())
                    | set(clusterer.getOrDefault(clusterer.featureCols))
                    | set(forest.getOrDefault(forest.featureCols)))
    filled = impute_with(f, medians(f, needed))
    scored = velocity.transform(filled).withColumnRenamed("prediction", "predicted_velocity")
    scored = clusterer.transform(scored)
    scored = forest.transform(scored)
    if normalize == "batch":
        scored = normalized_scores(scored)
    else:
        scored = scored.withColumn("anomaly_score", forest.normalized_score())
    return scored


def write_back_scores(rollup: DataFrame, scores: DataFrame) -> DataFrame:
    """Every rollup row of a scored aircraft takes the model values of that aircraft's
    oldest scored row (ties: smallest id); other aircraft keep their stored values.

    One keyed merge: a grouped pick per aircraft (partially aggregated before the
    shuffle, so a busy aircraft is combined inside each task), then one join on the
    address. The pick table has one row per aircraft; adaptive execution broadcasts it
    when its measured size allows and otherwise splits skewed join partitions.
    """
    pick = (scores.groupBy("icao24")
                  .agg(F.min_by(F.struct(*[F.col(c).alias(f"new_{c}") for c in SCORE_COLUMNS]),
                                F.struct("last_updated", "id")).alias("p"))
                  .select("icao24", "p.*")
                  .withColumn("_scored", F.lit(True)))
    merged = rollup.join(pick, "icao24", "left")
    out = merged.withColumns({c: F.when(F.col("_scored"), F.col(f"new_{c}")).otherwise(F.col(c))
                              for c in SCORE_COLUMNS})
    return out.drop("_scored", *[f"new_{c}" for c in SCORE_COLUMNS])
