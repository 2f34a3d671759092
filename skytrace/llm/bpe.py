"""Byte-pair encoding and decoding of whole texts with a stored vocabulary.

Words are encoded by speculation: greedy longest match proposes tokens, one vectorised check
tests every adjacent pair of a block's new words, and only words with a failing pair go
through exact merging.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words whose encoding a worker remembers before it starts afresh.
REMEMBERED = 400_000
NEVER = 1 << 40
#: Words merged side by side at a time.
MERGED = 50_000

# The split pattern of the word-end vocabulary; texts are lower-cased before it applies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WHITE = regex.compile(r"\p{White_Space}+")
#: Characters that Python's str.split takes for white space though they are not.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The printable stand-in of every byte: itself if printable, else the next free letter from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(rest)}


def packed(tokens: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Cut neighbouring tokens into the bytes of each word's 32-bit numbers."""
    data, ends = tokens.astype(np.int32).tobytes(), (4 * np.cumsum([0, *sizes])).tolist()
    return [data[low:high] for low, high in zip(ends, ends[1:])]


class Vocabulary:
    """Tokens, merges and special tokens of a vocabulary file whose words end in a marker."""

    def __init__(self, text: str):
        stored = json.loads(text)
        model = stored["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        #: Texts of all tokens, by id.
        texts = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.tokens = pa.array(map(texts.get, range(max(texts) + 1)), pa.string())
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: The two parts of every merge in one number, and the token it makes, by rank.
        self.merges = np.array([self.ids[a] << 32 | self.ids[b] for a, b in pairs], dtype=np.int64)
        self.merge_results = np.array([self.ids[a + b] for a, b in pairs], dtype=np.int64)
        self.letters = {b: c for b, c in byte_letters().items() if b != ord(c)}
        #: Tokens that end a word, by their text, and the longest of them.
        self.ends = {t.removesuffix(self.end): i for t, i in self.ids.items() if t.endswith(self.end)}
        self.longest_end = max(map(len, self.ends), default=0)
        #: By their first three letters, the lengths of the other tokens, longest first.
        sizes: dict[str, set[int]] = {}
        for token in self.ids:
            if not self.end or not token.endswith(self.end):
                sizes.setdefault(token[:3], {1, 2}).add(len(token))
        self.sizes = {start: sorted(found, reverse=True) for start, found in sizes.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: Token ids of known runs without white space, as the bytes of 32-bit numbers.
        self.known: dict[str, bytes] = {}

    @cached_property
    def tree(self) -> tuple[np.ndarray, ...]:
        """For each token the rank of its merge (-1: a single letter), its two parts, and whether its text encodes to itself."""
        size = len(self.tokens)
        rank, left, right = np.full(size, -1, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
        keys, ranks = self.merge_table
        latest = np.argsort(-ranks)
        keys, ranks = keys[latest], ranks[latest]
        whole = self.merge_results[ranks]
        rank[whole], left[whole], right[whole] = ranks, keys >> 32, keys & 0xFFFFFFFF
        own = np.bincount(whole, minlength=size) < 2
        return rank, left, right, own

    @cached_property
    def merge_table(self) -> tuple[np.ndarray, np.ndarray]:
        """All merges as sorted keys with their ranks; of a repeated one the first counts."""
        return np.unique(self.merges, return_index=True)

    def merge_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys, ranks = self.merge_table
        wanted = a << 32 | b
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of each token pair leaves exactly these two tokens.

        Takes both tokens apart again, the later merge first, and looks for a moment at
        which the two parts at the border would have merged with each other instead. Of
        merges with one rank the leftmost comes first.
        """
        rank, left, right, own = self.tree
        good = own[a] & own[b]
        until = np.full(len(a), NEVER, np.int64)
        border_first = np.zeros(len(a), dtype=bool)
        a, b = a.copy(), b.copy()
        at = np.flatnonzero(good)
        while len(at):
            joins = self.merge_ranks(a[at], b[at])
            bad = (joins < until[at]) | (border_first[at] & (joins == until[at]) & (joins < NEVER))
            good[at[bad]] = False
            at = at[~bad]
            ra, rb = rank[a[at]], rank[b[at]]
            open_ = (ra >= 0) | (rb >= 0)
            at, ra, rb = at[open_], ra[open_], rb[open_]
            first = ra > rb
            until[at], border_first[at] = np.maximum(ra, rb), ~first
            a[at[first]] = right[a[at[first]]]
            b[at[~first]] = left[b[at[~first]]]
        return good

    @cached_property
    def letter_ids(self) -> np.ndarray:
        """Tokens of single letters within a word (first row) and at its end, by code point; -1: none."""
        letters = [*map(chr, range(0x200))]
        return np.array([[self.ids.get(x, -1) for x in letters], [self.ids.get(x + self.end, -1) for x in letters]])

    def propose(self, word: str) -> list[int] | None:
        """Greedy longest match; None where a letter has no token."""
        out, start, n = [], 0, len(word)
        while True:
            if n - start <= self.longest_end and (token := self.ends.get(word[start:])) is not None:
                out.append(token)
                return out
            for size in self.sizes.get(word[start:start + 3], (2, 1)):
                if start + size < n and (token := self.ids.get(word[start:start + size])) is not None:
                    out.append(token)
                    start += size
                    break
            else:
                return None

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words side by side: the tokens of all words, and how many each has.

        Every pass merges one pair in each unfinished word, the lowest-ranked, of equals the
        leftmost. Letters without a token are left out.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        last = np.zeros(len(codes), dtype=np.int64)
        last[np.cumsum(sizes) - 1] = 1
        parts, word = self.letter_ids[last, codes], np.repeat(np.arange(len(words)), sizes)
        parts, word = parts[parts >= 0], word[parts >= 0]
        done: list[tuple[np.ndarray, np.ndarray]] = [(word[:0], parts[:0])]

        def ranks_at(places: np.ndarray) -> np.ndarray:
            after = np.minimum(places + 1, len(parts) - 1)
            return np.where((word[after] == word[places]) & (after > places), self.merge_ranks(parts[places], parts[after]), NEVER)

        ranks = ranks_at(np.arange(len(parts)))
        while len(parts):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff([*starts, len(word)]))
            going = least < NEVER
            if not going.all():
                done.append((word[~going], parts[~going]))
                parts, word, ranks, least = parts[going], word[going], ranks[going], least[going]
            at = np.flatnonzero(ranks == least)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])[:len(at)]]
            parts[at] = self.merge_results[ranks[at]]
            stays = np.ones(len(parts), dtype=bool)
            stays[at + 1] = False
            parts, word, ranks = parts[stays], word[stays], ranks[stays]
            at -= np.arange(len(at))
            before = at[at > 0] - 1
            ranks[at], ranks[before] = ranks_at(at), ranks_at(before)
        word, parts = (np.concatenate(x) for x in zip(*done))
        return parts[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Tokens of each distinct word (letters stand for bytes), as the bytes of 32-bit numbers."""
        proposed = [*map(self.propose, words)]
        sizes = np.array([len(p or ()) for p in proposed], dtype=np.int64)
        tokens = np.fromiter((t for p in proposed if p for t in p), dtype=np.int64)
        word = np.repeat(np.arange(len(sizes)), sizes)
        fails = sizes == 0
        fails[word[~self.tree[3][tokens]]] = True
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(tokens[inner] << 32 | tokens[inner + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        fails[word[inner[~good[back]]]] = True
        encoded = dict(zip(words, packed(tokens, sizes)))
        failing = [words[k] for k in np.flatnonzero(fails)]
        for low in range(0, len(failing), MERGED):
            some = failing[low:low + MERGED]
            encoded.update(zip(some, packed(*self.merge(some))))
        return encoded

    def learn(self, chunks: set[str]) -> None:
        """Remember the tokens of runs without white space."""
        pieces = {c: [self.stand_in(p) for p in ([c.lower()] if c.isalpha() and c.lower().isalpha() and "Σ" not in c else
                                                 PIECES.findall(c.replace("Σ", "σ").lower()))] for c in chunks}
        words = self.encode_words([*{p for ps in pieces.values() for p in ps}])
        self.known.update({c: words[ps[0]] if len(ps) == 1 else b"".join([words[p] for p in ps]) for c, ps in pieces.items()})

    def stand_in(self, piece: str) -> str:
        """A piece with one letter for each of its bytes."""
        if piece.isascii() and piece.isprintable():
            return piece
        return piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)

    def chunks(self, text: str) -> list[str]:
        """A text's runs without white space in order; special tokens stand alone."""
        if self.split_special and "<|" in text:
            parts = self.split_special.split(text)
            return [c for k, part in enumerate(parts) for c in ([part] if k % 2 else self.plain_chunks(part))]
        return self.plain_chunks(text)

    @staticmethod
    def plain_chunks(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        return [c for c in WHITE.split(text) if c] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.chunks(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.known.update({s: np.int32(i).tobytes() for s, i in self.special.items()})
        if new := set().union(*split) - self.known.keys():
            self.learn(new)
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, chunks)), dtype=np.int32) for chunks in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of each list's tokens joined by one space, as a vocabulary without decoder gives them."""
        tokens = self.tokens.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.append(0, sizes), dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens), " ")


_OPEN: dict[int, Vocabulary] = {}


def opened(shared) -> Vocabulary:
    """The vocabulary of a broadcast file, read once in each Python worker."""
    key = hash(shared.value)
    if key not in _OPEN:
        _OPEN.clear()
        _OPEN[key] = Vocabulary(shared.value)
    return _OPEN[key]


def share_vocabulary(spark: SparkSession, path: str):
    """Broadcast a vocabulary file (a few MB, whatever the corpus holds)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def slices(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[list[str]]:
    """Texts in groups of a bounded size; null texts are empty."""
    group, size = [], 0
    for text in column:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= most_bytes:
            yield group
            group, size = [], 0
    yield group


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``id`` and token ``ids`` (array of int) of every row's whole text; a null text has none.

    With ``decode`` also the ``text`` that the ids decode to, made by the same Python worker, so
    that an executor holds one vocabulary for each core and not two.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)
    names = ["id", "ids", "text"] if decode else ["id", "ids"]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = opened(shared)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                ids = vocabulary.encode(texts)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                columns = [batch.column(0).slice(done, len(texts)), lists]
                yield pa.RecordBatch.from_arrays([*columns, vocabulary.decode(lists)] if decode else columns, names)
                done += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encoded, f"id {kind}, ids array<int>" + ", text string" * decode)


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add the decoded ``text`` to a frame of ``id`` and ``ids``."""
    shared = share_vocabulary(encoded.sparkSession, vocabulary_path)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = opened(shared)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, vocabulary.decode(part.column(1))], ["id", "ids", "text"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(decoded, f"id {kind}, ids array<int>, text string")
