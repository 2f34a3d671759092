"""Removal of passages that occur earlier in the corpus, by level-wise doubling.

Runs of words that repeat at half the wanted length are candidates; only they are extended to
the whole length and compared again. On the first level a fixed share of the runs stands for
all: of every run of the wanted length, the half-length run inside it with the least hash.
Equal passages choose equal runs, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.components import cut
from skytrace.llm.words import text_blocks, window_hashes, word_bounds, word_hashes


class Block:
    """Words of a block of texts with their hashes, and which windows lie within one text."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, window: int):
        self.data, self.window = data, window
        self.begins, self.ends, self.firsts = word_bounds(data, starts)
        self.hashes = word_hashes(data, self.begins, self.ends)
        self.row = np.repeat(np.arange(len(starts) - 1), np.diff(self.firsts))
        n = max(0, len(self.begins) - window + 1)
        self.inside = self.row[:n] == self.row[window - 1:window - 1 + n]

    def choices(self, runs: np.ndarray) -> np.ndarray:
        """For each window the start of the half-length run that it chooses."""
        if not len(self.inside):
            return np.zeros(0, np.int64)
        return sliding_window_view(runs, self.window - self.window // 2 + 1).argmin(axis=1) + np.arange(len(self.inside))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all half-length runs, and the starts of those that a window within one text chooses."""
        runs = window_hashes(self.hashes, self.window // 2)
        chosen = np.zeros(len(runs), dtype=bool)
        chosen[self.choices(runs)[self.inside]] = True
        return runs, np.flatnonzero(chosen)

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the windows whose chosen run is among the ``repeated`` ones."""
        known = np.zeros(len(self.begins), dtype=bool)
        known[repeated] = True
        return np.flatnonzero(self.inside & known[self.choices(window_hashes(self.hashes, self.window // 2))])

    def again(self, lanes: np.ndarray) -> np.ndarray:
        """Whether each window of the given hashes occurs earlier in the same text."""
        order = np.lexsort((np.arange(len(self.inside)), lanes, self.row[:len(self.inside)]))
        order = order[self.inside[order]]
        later = np.zeros(len(self.inside), dtype=bool)
        same = (lanes[order[1:]] == lanes[order[:-1]]) & (self.row[order[1:]] == self.row[order[:-1]])
        later[order[1:][same]] = True
        return later


def lists(column: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Row (from zero) and value of every entry of some rows of a list column."""
    part = column.slice(first, last - first)
    sizes = np.array([len(x) if x.is_valid else 0 for x in part], dtype=np.int64)
    values = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(last - first), sizes), values


def chosen_runs(docs: DataFrame, window: int, kind: str) -> DataFrame:
    """``run`` (hash), ``id`` and word position ``at`` of every chosen half-length run."""

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, starts in text_blocks(batch.column(1)):
                block = Block(data, starts, window)
                runs, at = block.anchors()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[at].view(np.int64)), batch.column(0).take(pa.array(first + block.row[at])),
                     pa.array((at - block.firsts[block.row[at]]).astype(np.int32))], ["run", "id", "at"])

    return docs.where("id is not null").select("id", "text").mapInArrow(chosen, f"run long, id {kind}, at int")


def extended_windows(docs: DataFrame, window: int, kind: str) -> DataFrame:
    """Hash (``high``, ``low``), ``id`` and position ``at`` of every whole window whose chosen run repeats; of equal ones in a text the first."""

    def extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in text_blocks(batch.column(1)):
                block = Block(data, starts, window)
                row, at = lists(batch.column(2), first, last)
                high = window_hashes(block.hashes, window)
                wanted = block.candidates(np.unique(block.firsts[row] + at))
                wanted = wanted[~block.again(high)[wanted]]
                low = window_hashes(block.hashes, window, lane=1)[wanted] >> np.uint64(33)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high[wanted].view(np.int64)), pa.array(low.astype(np.int32)),
                     batch.column(0).take(pa.array(first + block.row[wanted])),
                     pa.array((wanted - block.firsts[block.row[wanted]]).astype(np.int32))], ["high", "low", "id", "at"])

    return docs.select("id", "text", "runs").mapInArrow(extended, f"high long, low int, id {kind}, at int")


def earlier_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """For each ``id`` the word positions ``starts`` of windows that also occur in a document with a smaller id."""
    kind = docs.schema["id"].dataType.simpleString()
    runs = chosen_runs(docs, window, kind)
    # Read from a table, the repeated runs leave Spark free to split the rows of a very common one.
    repeated = cut(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"))
    level = cut(runs.join(repeated, "run").groupBy("id").agg(F.collect_list("at").alias("runs")))
    windows = cut(extended_windows(docs.join(level, "id"), window, kind))
    firsts = cut(windows.groupBy("high", "low").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                 .where("first < last").drop("last"))
    return cut(windows.join(firsts, ["high", "low"]).where("id > first").groupBy("id").agg(F.collect_list("at").alias("starts")))


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a run of ``window`` words covers which occurs earlier.

    Earlier means in a document with a smaller id, or at an earlier word of the same one;
    runs are judged on the texts as given. Returns ``id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by one space. A null text has no words. Repeated rows are
    one document and each is returned; in rows without id only repeats within the row go.
    """
    if window % 2:
        raise ValueError("the window is doubled from half its length, so it must be even")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.join(earlier_windows(texts, window), "id", "left")

    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in text_blocks(batch.column(1)):
                block = Block(data, starts, window)
                row, at = lists(batch.column(2), first, last)
                gone = np.zeros(len(block.begins) + 1, dtype=np.int64)
                opens = np.flatnonzero(block.again(window_hashes(block.hashes, window)))
                opens = np.union1d(opens, block.firsts[row] + at).astype(np.int64)
                gone[opens] += 1
                gone[opens + window] -= 1
                covered = np.cumsum(gone)[:-1] > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(block.firsts), pa.int64()),
                     pa.array(np.bincount(block.row[covered], minlength=last - first), pa.int64()),
                     pa.array(kept_texts(block, covered), pa.string())], ["id", "n_words", "n_removed", "kept"])

    return found.select("id", "text", "starts").mapInArrow(removed, f"id {kind}, n_words long, n_removed long, kept string")


def kept_texts(block: Block, covered: np.ndarray) -> list[str]:
    """The uncovered words of each text, joined by one space."""
    out = []
    data = block.data.tobytes()
    for low, high in zip(block.firsts[:-1], block.firsts[1:]):
        if low == high:
            out.append("")
            continue
        words = data[block.begins[low]:block.ends[high - 1]].split()
        gone = covered[low:high]
        if gone.any():
            words = [words[k] for k in np.flatnonzero(~gone)]
        out.append(b" ".join(words).decode("utf-8"))
    return out

