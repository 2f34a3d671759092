"""Scoring rollup rows as they arrive with the stored models.

Each micro-batch is scored with ``foreachBatch``: missing inputs take their median over
the micro-batch, and anomaly scores are rescaled with the forest's stored training
range and clamped to [0, 1], so a score does not depend on what else arrived with it.
Output partitions are keyed by the micro-batch number, so a replay overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.models.scoring import score_rows

OUTPUT_COLUMNS = ["id", "icao24", "last_updated", "predicted_velocity", "cluster_id", "anomaly_score"]


def start_scoring(spark: SparkSession, rollup_stream: DataFrame, models, out_dir: str,
                  checkpoint_dir: str, trigger: dict | None = None):
    velocity, clusterer, forest = models
    trigger = trigger or {"processingTime": "15 seconds"}

    def each(batch: DataFrame, epoch: int) -> None:
        scored = score_rows(batch, velocity, clusterer, forest, normalize="stored")
        # A folder of its own for each micro-batch: repeating one replaces its rows.
        scored.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    return (rollup_stream.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())
