"""Benchmark passages in training documents, found with spaced seeds.

Fixed masks pick some of a few consecutive words and skip the others; the hashes of the picked
words are joined between documents and benchmark. A passage of which single words were
exchanged still matches under one of the masks. Items too short for these masks get masks of
their own length. Around every hit the two texts are laid side by side and compared word by word.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.components import cut

#: Word offsets that each mask picks. Of 13 words with two exchanged, one mask always fits unharmed.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: An overlap is judged over this many words, of which this share must agree.
SPAN, AGREEING = 13, 0.8
#: Items of fewer words must agree in all of them.
LEAST_EXCHANGED = 8
#: Benchmark seeds up to which they travel to every task instead of being joined by hash.
BROADCAST_SEEDS = 500_000


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; none for a null text."""
    return F.filter(F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def short_masks(words: int) -> list[tuple[int, ...]]:
    """Masks for an item of so few words, one of which any allowed exchange leaves unharmed.

    With two groups of words more than exchanges, every choice of exchanges spares two groups.
    """
    exchanged = int((1 - AGREEING) * words + 1e-9) if words >= LEAST_EXCHANGED else 0
    groups = exchanged + 2
    return [tuple(k for k in range(words) if k % groups not in gone) for gone in combinations(range(groups), exchanged)]


def seeds(texts: DataFrame, masks: dict[int, list[tuple[int, ...]]], whole: bool = False) -> DataFrame:
    """``id``, position ``at`` and ``seed`` hash for every mask at every word where it fits.

    ``masks`` holds the masks for each number of words of a benchmark item, ``SPAN`` for longer
    ones too. With ``whole``, texts are such items and take the masks of their own length alone.
    """
    size = F.size("words")
    least = min(m[-1] for group in masks.values() for m in group) + 1
    places = texts.where(size >= least).select("id", "words", F.explode(F.sequence(F.lit(0), size - least)).alias("at"))

    def hashed(length: int, k: int, mask: tuple[int, ...]) -> Column:
        seed = F.xxhash64(F.lit(k if length == SPAN else 100 * length + k), *(F.get("words", F.col("at") + o) for o in mask))
        fits = F.col("at") + mask[-1] < size
        if whole:
            fits &= F.least(size, F.lit(SPAN)) == length
        return F.when(fits & (F.col("at") == 0) if whole and length < SPAN else fits, seed)

    # Plain expressions alone keep Spark from copying a text's words for each of its places.
    every = F.array(*(hashed(n, k, m) for n, group in masks.items() for k, m in enumerate(group)))
    return (places.select("id", "at", every.alias("seeds")).select("id", "at", F.explode("seeds").alias("seed"))
            .where("seed is not null"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", least_words: int = 4) -> DataFrame:
    """Every pair of a document and a benchmark item that overlap.

    They overlap where, side by side, at least 80% of 13 consecutive words agree (of all
    words of a shorter item, and all words of one below eight). Items below ``least_words``
    are common phrases and overlap nothing. Returns ``id``, ``item``, ``agreeing`` (equal words over the whole item in the
    best alignment) and ``item_words``. Null texts overlap nothing; repeated rows count once.
    """
    texts = docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
    items = benchmark.select(F.col(item_col).alias("id"), plain_words(F.col(item_text_col)).alias("words")).distinct()
    items = items.where(F.size("words") >= least_words)
    short = [r[0] for r in items.where(F.size("words") < SPAN).select(F.size("words")).distinct().collect()]
    masks = {SPAN: [*MASKS]} | {n: short_masks(n) for n in sorted(short) if n}
    sought = cut(seeds(items, masks, whole=True).select(F.col("id").alias("item"), F.col("at").alias("item_at"), "seed").distinct())
    items = items.select(F.col("id").alias("item"), F.col("words").alias("item_words"))
    if sought.count() <= BROADCAST_SEEDS:
        sought, items = F.broadcast(sought), F.broadcast(items)
    hits = (seeds(texts, masks).join(sought, "seed").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = cut(hits)
    agree = F.transform("item_words", lambda word, k: F.coalesce(
        F.when(F.col("shift") + k >= 0, F.get("words", F.col("shift") + k)) == word, F.lit(False)).cast("int"))
    span = F.least(F.lit(SPAN), F.size("item_words"))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("agree") - span + 1),
                                   lambda k: F.aggregate(F.slice("agree", k, span), F.lit(0), lambda a, b: a + b)))
    return (texts.join(hits, "id").join(items, "item").withColumn("agree", agree)
            .where(best >= F.when(span < LEAST_EXCHANGED, span).otherwise(AGREEING * span))
            .groupBy("id", "item").agg(F.max(F.aggregate("agree", F.lit(0), lambda a, b: a + b)).alias("agreeing"),
                                       F.max(F.size("item_words")).alias("item_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that overlap a benchmark item; columns stay as they are."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
