"""The model run registry: one appended row per training run.

Parquet has no in-place update, so the active run is derived on read: the newest
``trained_at`` per model name (ties: greatest id) is active, whatever the stored flag says.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.session import path_exists

REGISTRY_DDL = ("id BIGINT, model_name STRING, model_type STRING, version STRING, "
                "training_rows INT, metric_name STRING, metric_value DOUBLE, "
                "artifact_path STRING, trained_at TIMESTAMP, is_active BOOLEAN")

# Task of each registered model name.
MODEL_TASKS = {
    "velocity_predictor": "regression",
    "flight_clusterer": "clustering",
    "anomaly_detector": "anomaly detection",
}


def version_of(trained_at: _dt.datetime) -> str:
    return trained_at.astimezone(_dt.timezone.utc).strftime("%Y%m%d_%H%M")


def register_run(spark: SparkSession, registry_path: str, model_name: str, model_type: str,
                 training_rows: int, metric_name: str, metric_value: float | None,
                 artifact_path: str, trained_at: _dt.datetime | None = None) -> DataFrame:
    """Append one active run; older runs of the name become inactive on read.

    Ids rise with the time of registration and end in random bits, so trainers that register
    at once need no lock.
    """
    now = _dt.datetime.now(_dt.timezone.utc)
    trained_at = trained_at or now
    run_id = int(now.timestamp() * 1e6) << 10 | secrets.randbits(10)
    row = [(run_id, model_name, model_type, version_of(trained_at), int(training_rows),
            metric_name, None if metric_value is None else float(metric_value), artifact_path,
            trained_at if trained_at.tzinfo else trained_at.replace(tzinfo=_dt.timezone.utc), True)]
    df = spark.createDataFrame(row, REGISTRY_DDL)
    df.write.mode("append").parquet(registry_path)
    return df


def registered_runs(spark: SparkSession, registry_path: str) -> DataFrame:
    """All runs of a registry; none where nothing was registered yet."""
    if not path_exists(spark, registry_path):
        return spark.createDataFrame([], REGISTRY_DDL)
    return spark.read.schema(REGISTRY_DDL).parquet(registry_path)


def active_models(runs: DataFrame) -> DataFrame:
    """Every run with ``active`` derived from history and the stored flag kept."""
    w = Window.partitionBy("model_name").orderBy(F.col("trained_at").desc(), F.col("id").desc())
    return runs.select("id", "model_name", "version", "trained_at",
                       F.col("is_active").alias("stored_active"),
                       (F.row_number().over(w) == 1).alias("active"))


def model_summary(runs: DataFrame) -> DataFrame:
    """One line per model name from its active run."""
    w = Window.partitionBy("model_name").orderBy(F.col("trained_at").desc(), F.col("id").desc())
    active = runs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    task = F.lit(None).cast("string")
    for name, label in MODEL_TASKS.items():
        task = F.when(F.col("model_name") == name, F.lit(label)).otherwise(task)
    return active.select("model_name", F.col("model_type").alias("algorithm"), task.alias("task"),
                         "metric_name", "metric_value", "artifact_path", "version", "training_rows",
                         "trained_at")
