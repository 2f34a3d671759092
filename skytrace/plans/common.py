"""Helpers shared by the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skytrace.session import hadoop_path, work_dir
from skytrace.sources.tables import read_table, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def data_digest(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short fingerprint of the input tables (path, files, size, modification time)."""
    h = hashlib.sha1()
    for name in names:
        path, files = hadoop_path(spark, table_path(data_dir, name))
        held, changed = files.getContentSummary(path), files.getFileStatus(path).getModificationTime()
        h.update(f"{path}:{held.getFileCount()}:{held.getLength()}:{changed}".encode())
    return h.hexdigest()[:16]


def model_root(spark: SparkSession, data_dir: str) -> str:
    """The model store used for models trained on this folder's rollup."""
    return work_dir(spark, "models", data_digest(spark, data_dir, ["flight_rollup"]), fresh=False)


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job (the folder itself is not created)."""
    return work_dir(spark, "runs", job, create=False)
