"""Text quality from attention-based multiple-instance learning over passages.

A document is a bag of passages of which only the whole has a label. Every passage is
encoded; a gated attention learned from the documents' labels weighs the passages; and the
weighted sum of their encodings is scored. A text whose junk hides behind a clean opening is
judged by the passages that tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytrace.llm.labelled import Adam, labelled_sample, sigmoid
from skytrace.llm.words import text_blocks, word_bounds, word_hashes

#: Documents to learn from at most, words in a passage, and sizes of encoding and gate.
SAMPLE, PASSAGE, HIDDEN, GATE = 5_000, 40, 12, 8
STEPS, RATE, DECAY = 250, 0.03, 1e-4
TRAITS = 11


def letter_class(letters: bytes | range) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[*letters]] = True
    return table


CLASSES = [letter_class(x) for x in (range(65, 91), range(97, 123), range(48, 58), range(128, 256), b".,;:'\"-", b"!?",
                                     b"|/\\_<>[]{}()=+~^`", b"#$%&*@")]


def passages(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Traits of every passage, block by block.

    Yields the first and the last-plus-one row, the passages' row numbers within the block,
    and an array of traits: shares of letter classes, word length, and how often words repeat
    at once and within the passage. A text without words has no passage.
    """
    for first, last, data, starts in text_blocks(texts):
        begins, ends, firsts = word_bounds(data, starts)
        row = np.repeat(np.arange(last - first), np.diff(firsts))
        place = np.arange(len(begins)) - firsts[:-1][row]
        opens = np.flatnonzero(place % PASSAGE == 0)
        if not len(opens):
            yield first, last, np.zeros(0, np.int64), np.zeros((0, TRAITS), np.float32)
            continue
        passage = np.repeat(np.arange(len(opens)), np.diff([*opens, len(begins)]))
        words = np.diff([*opens, len(begins)]).astype(np.float32)
        size = np.add.reduceat(ends - begins, opens).astype(np.float32)
        spans = np.empty(2 * len(opens), dtype=np.int64)
        spans[::2] = begins[opens]
        spans[1::2] = ends[np.append(opens[1:], len(begins)) - 1]
        spans = np.minimum(spans, len(data) - 1)
        shares = [np.add.reduceat(kind[data], spans, dtype=np.int32)[::2] / size for kind in CLASSES]
        hashes = word_hashes(data, begins, ends)
        again = np.zeros(len(begins), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
        keys = np.sort(passage.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
        fresh = np.append(True, keys[1:] != keys[:-1])
        distinct = np.bincount((keys[fresh] >> np.uint64(32)).astype(np.int64), minlength=len(opens))
        traits = [*shares, np.log(size / words), np.add.reduceat(again, opens, dtype=np.int32) / words, distinct / words]
        yield first, last, row[opens], np.stack(traits, axis=1).astype(np.float32)


@dataclass
class PassageAttention:
    """Weights of the encoder, the gated attention and the score; empty texts have a score of their own."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    empty: float

    def forward(self, x: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encodings, both halves of the gate, attention, bag sums and raw scores."""
        encode, shift, look, gate, ask, out, bias = self.weights
        h = np.tanh(x @ encode + shift)
        looks, gates = np.tanh(h @ look), sigmoid(h @ gate)
        raw = (looks * gates) @ ask
        heat = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        share = heat / np.repeat(np.add.reduceat(heat, starts), counts)
        bags = np.add.reduceat(share[:, None] * h, starts, axis=0)
        return h, looks, gates, share, bags, bags @ out + bias[0]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Score of each text."""
        scores = np.full(len(texts), self.empty)
        for first, _, rows, traits in passages(texts):
            if len(rows):
                bags, starts, counts = np.unique(rows, return_index=True, return_counts=True)
                x = (traits - self.centre) / self.spread
                scores[first + bags] = sigmoid(self.forward(x, starts, counts)[-1])
        return scores


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> PassageAttention:
    """Learn from at most ``most`` labelled texts. Without any, every text scores 0.5."""
    sample = labelled_sample(docs, labels, label, most).toArrow()
    texts = pa.array(sample["text"].to_pylist(), pa.string())
    y = sample["label"].to_numpy().astype(np.float32)
    random = np.random.default_rng(7)
    shapes = [(TRAITS, HIDDEN), (HIDDEN,), (HIDDEN, GATE), (HIDDEN, GATE), (GATE,), (HIDDEN,), (1,)]
    weights = [random.normal(0, 0.3 if len(s) == 2 or s == (GATE,) else 0, s).astype(np.float32) for s in shapes]
    found = [(first + rows, traits) for first, _, rows, traits in passages(texts)]
    rows = np.concatenate([np.zeros(0, np.int64), *(r for r, _ in found)])
    x = np.concatenate([np.zeros((0, TRAITS), np.float32), *(t for _, t in found)])
    filled, starts, counts = np.unique(rows, return_index=True, return_counts=True)
    blank = np.setdiff1d(np.arange(len(y)), filled)
    # A few empty texts among many leave their score near the middle.
    model = PassageAttention(np.zeros(TRAITS, np.float32), np.ones(TRAITS, np.float32), weights,
                             float((y[blank].sum() + 1) / (len(blank) + 2)))
    if not len(filled):
        return model
    model.centre, model.spread = x.mean(0), x.std(0) + 0.01
    x, y = (x - model.centre) / model.spread, y[filled]
    adam = Adam(weights, RATE)
    for _ in range(STEPS):
        encode, _, look, gate, ask, out, _ = weights
        h, looks, gates, share, bags, raw = model.forward(x, starts, counts)
        slope = ((sigmoid(raw) - y) / len(y)).astype(np.float32)
        to_bag = slope[:, None] * out
        each = np.repeat(to_bag, counts, axis=0)
        to_share = (each * h).sum(1)
        to_raw = share * (to_share - np.repeat(np.add.reduceat(share * to_share, starts), counts))
        to_looks = to_raw[:, None] * ask * gates * (1 - looks ** 2)
        to_gates = to_raw[:, None] * ask * looks * gates * (1 - gates)
        to_h = (share[:, None] * each + to_looks @ look.T + to_gates @ gate.T) * (1 - h ** 2)
        slopes = [x.T @ to_h, to_h.sum(0), h.T @ to_looks, h.T @ to_gates, (looks * gates).T @ to_raw, bags.T @ slope,
                  slope.sum(keepdims=True)]
        adam.apply([g + DECAY * w for g, w in zip(slopes, weights)])
    return model
