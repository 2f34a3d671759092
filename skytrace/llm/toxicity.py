"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its lower-case words and the words' first letters, hashed. Beside a
weight for each term the machine learns a short vector for each, whose products score pairs
of terms: an insult beside the mention of a group weighs more than both alone. Terms are kept
for what they tell alone or for what two of them tell together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.components import cut
from skytrace.llm.labelled import Adam, labelled_sample, sigmoid
from skytrace.llm.words import text_blocks, word_bounds, word_hashes

#: Texts to learn from at most, terms the machine keeps, and numbers in a term's vector.
SAMPLE, TERMS, FACTORS = 12_000, 512, 4
#: First bytes of a word that count as a term of their own.
STEM = 5
STEPS, RATE, DECAY = 200, 0.1, 1e-5
#: Frequent terms whose pairs are examined, how many of them are kept at most, and the chi-squared
#: value that a pair needs; the best of half a million random pairs stays well below it.
COMMON, PAIRED, PAIR_GAIN = 1024, 128, 45.0

# ASCII capitals to small letters, ASCII punctuation to spaces, all else as it is.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[b for b in range(33, 128) if not chr(b).isalnum()]] = 32


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term hash) pairs of a string column."""
    rows, terms = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, data, starts in text_blocks(texts):
        folded = FOLD[data]
        begins, ends, firsts = word_bounds(folded, starts)
        words = word_hashes(folded, begins, ends)
        stems = word_hashes(folded, begins, np.minimum(ends, begins + STEM)) ^ np.uint64(0x5555)
        row = np.repeat(np.arange(first, first + len(starts) - 1), np.diff(firsts))
        rows += [row, row]
        terms += [words, stems]
    return np.concatenate(rows), np.concatenate(terms)


@dataclass
class FactorizationMachine:
    """Terms (sorted hashes) with their weights and vectors; small enough to travel with each task."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def present(self, texts: pa.Array) -> np.ndarray:
        """Which of the machine's terms each text holds, as 0 and 1."""
        out = np.zeros((len(texts), len(self.terms)), dtype=np.float32)
        if len(self.terms):
            rows, terms = text_terms(texts)
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            found = self.terms[at] == terms
            out[rows[found], at[found]] = 1
        return out

    def raw(self, x: np.ndarray) -> np.ndarray:
        mixed = x @ self.vectors
        return self.bias[0] + x @ self.weights + 0.5 * ((mixed ** 2).sum(1) - x @ (self.vectors ** 2).sum(1))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Score of each text; one without known terms gets what such texts got in learning."""
        return np.concatenate([np.zeros(0), *(sigmoid(self.raw(self.present(texts.slice(k, 2000))))
                                              for k in range(0, len(texts), 2000))])


def telling_terms(sample: DataFrame, documents: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The terms whose presence differs most between the labels, and the most frequent of all terms.

    The first are chosen by their chi-squared statistic. Spark counts the terms, and only the
    chosen ones reach the driver.
    """

    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for k in range(0, len(batch), 200):
                rows, terms = text_terms(batch.column(0).slice(k, 200))
                order = np.lexsort((terms, rows))
                rows, terms = rows[order], terms[order]
                fresh = np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))[:len(rows)]
                yield pa.RecordBatch.from_arrays([pa.array(terms[fresh].view(np.int64)), pa.array(labels[k + rows[fresh]], pa.int32())],
                                                 ["term", "label"])

    n = F.col("n")
    gain = F.pow(F.col("hits") - n * share, F.lit(2)) / (n * share * (1 - share))
    counts = cut(sample.select("text", "label").mapInArrow(distinct, "term long, label int").groupBy("term")
                 .agg(F.count("*").alias("n"), F.sum("label").alias("hits")).where((n >= 3) & (n < documents)))
    telling = counts.where(gain > 4).orderBy(gain.desc(), "term").limit(TERMS)
    common = counts.orderBy(n.desc(), "term").limit(COMMON)
    return tuple(np.sort(np.array([r["term"] for r in chosen.select("term").collect()], dtype=np.int64).view(np.uint64))
                 for chosen in (telling, common))


def telling_pairs(bits: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Columns of ``bits`` (packed presence of terms by text) that tell the label together with another one."""
    size, share = 8 * bits.shape[1], y.mean()
    both, hits = np.zeros((size, size), np.float32), np.zeros((size, size), np.float32)
    for k in range(0, len(y), 2000):
        x = np.unpackbits(bits[k:k + 2000], axis=1).astype(np.float32)
        both += x.T @ x
        hits += x.T @ (x * y[k:k + 2000, None])
    gain = (hits - both * share) ** 2 / np.maximum(both * share * (1 - share), 1e-9)
    np.fill_diagonal(gain, 0)
    best = gain.max(axis=0)
    order = np.argsort(-best, kind="stable")[:PAIRED]
    return order[best[order] > PAIR_GAIN]


def present_terms(sample: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` each text of the sample holds, packed eight to a byte, and the labels."""
    none = np.zeros(0, np.float32)
    finder = FactorizationMachine(terms, none, none, none)

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                bits = np.packbits(finder.present(part.column(0)).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bits], pa.binary()), part.column(1)], ["bits", "label"])

    seen = sample.select("text", "label").mapInArrow(held, "bits binary, label int").toArrow()
    y = seen["label"].to_numpy().astype(np.float32)
    return np.frombuffer(b"".join(seen["bits"].to_pylist()), dtype=np.uint8).reshape(len(y), -(-len(terms) // 8)), y


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE) -> FactorizationMachine:
    """Learn from at most ``most`` labelled texts. Without any, every text scores 0.5."""
    sample = cut(labelled_sample(docs, labels, label, most))
    documents, share = sample.agg(F.count("*"), F.avg("label")).first()
    learnable = documents and 0 < share < 1
    terms, common = telling_terms(sample, documents, share) if learnable else (np.zeros(0, np.uint64),) * 2
    if len(common := np.setdiff1d(common, terms)):
        terms = np.union1d(terms, common[telling_pairs(*present_terms(sample, common))])
    random = np.random.default_rng(7)
    machine = FactorizationMachine(terms, np.zeros(1, np.float32), np.zeros(len(terms), np.float32),
                                   random.normal(0, 0.01, (len(terms), FACTORS)).astype(np.float32))
    if not documents:
        return machine
    bits, y = present_terms(sample, terms)
    x = np.unpackbits(bits, axis=1)[:, :len(terms)].astype(np.float32)
    share = min(max(share, 0.01), 0.99)
    machine.bias[0] = np.log(share / (1 - share))
    adam = Adam([machine.bias, machine.weights, machine.vectors], RATE)
    for _ in range(STEPS):
        slope = ((sigmoid(machine.raw(x)) - y) / len(y)).astype(np.float32)
        total = slope @ x
        vectors = x.T @ (slope[:, None] * (x @ machine.vectors)) - machine.vectors * total[:, None]
        adam.apply([slope.sum(keepdims=True), total + DECAY * machine.weights, vectors + DECAY * machine.vectors])
    return machine
