"""Publishing landed polls as messages while they land."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytrace.sources.snapshots import decode_snapshots, lasting_event_id, to_messages


def start_publishing(snapshots: DataFrame, folder: str, checkpoint_dir: str, trigger: dict | None = None):
    """Publish every usable state of a stream of polls to a message folder, each exactly once.

    Spark's file sink lists the finished files of each micro-batch in the folder's own log, in one
    step. Readers follow that log, so they see a micro-batch whole or not at all, and a restarted
    publisher that writes one again adds nothing. Event ids come from the snapshot and the state's
    place, so they do not change either.
    """
    messages = to_messages(decode_snapshots(snapshots, event_id=lasting_event_id()))
    return (messages.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint_dir)
            .outputMode("append").trigger(**(trigger or {"processingTime": "15 seconds"})).start())
