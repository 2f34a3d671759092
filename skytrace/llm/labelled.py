"""Bounded samples of labelled documents, and applying a fitted scorer to a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every fifth document, by a checksum of its id, is never learned from.
FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning; a row without id is."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents outside the held-out fold, as ``text`` and ``label``.

    Labels are few and small, so they are thinned by the hash of their id before their texts
    are looked up. Null texts, ids and labels are left out.
    """
    chosen = (labels.where(~held_out()).where(F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return (docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def score_texts(docs: DataFrame, scorer: Callable[[pa.Array], np.ndarray], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``id``, ``held_out`` and the ``score`` (0 to 1) of every row's whole text."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scorer(batch.column(2)), pa.float64())],
                                             ["id", "held_out", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(
        scored, f"id {kind}, held_out boolean, score double")


def keep_scored(docs: DataFrame, scorer: Callable[[pa.Array], np.ndarray], least: float) -> DataFrame:
    """Keep the rows whose text scores ``least`` or more; columns stay as they are."""
    at = docs.columns.index("text")

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch.column(at).cast(pa.string())) >= least))

    return docs.mapInArrow(kept, docs.schema)


class Adam:
    """Adam steps over a list of arrays, changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def apply(self, slopes: list[np.ndarray]) -> None:
        self.step += 1
        for w, m, s, g in zip(self.weights, self.mean, self.square, slopes):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.step)) / (np.sqrt(s / (1 - 0.999 ** self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
