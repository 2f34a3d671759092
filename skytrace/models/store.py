"""Saving fitted models under a name and loading them back.

Every save is a version of its own, ``<root>/<name>/<version>``, in Spark ML's format. A mark
written last makes a version count, so an interrupted save is never loaded, two trainers can
save at once, and older versions stay loadable. A name that was never saved loads as ``None``.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from skytrace.session import hadoop_path

COMPLETE = "_COMPLETE"


def model_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def save_model(model, root: str, name: str) -> str:
    """Save a model as the newest version under ``name`` and return the version's folder."""
    version = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{model_path(root, name)}/{version}"
    model.save(path)
    mark, files = hadoop_path(model_session(), f"{path}/{COMPLETE}")
    files.create(mark).close()
    return path


def model_session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def load_model(spark: SparkSession, root: str, name: str):
    """The newest version saved under ``name``, or ``None`` when there is none."""
    pattern, files = hadoop_path(spark, f"{model_path(root, name)}/*/{COMPLETE}")
    versions = [found.getPath().getParent().toString() for found in files.globStatus(pattern) or []]
    return load_version(spark, max(versions)) if versions else None


def load_version(spark: SparkSession, path: str):
    """The model in a version's folder, such as the registry names for each run."""
    cls = DefaultParamsReader.loadMetadata(path, spark.sparkContext)["class"]
    if cls.endswith("PipelineModel"):
        return PipelineModel.load(path)
    module, _, attr = cls.rpartition(".")
    return getattr(importlib.import_module(module), attr).load(path)
