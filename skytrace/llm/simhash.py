"""SimHash fingerprints of documents, and groups of documents whose fingerprints are close."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.components import connected_components, cut

#: Shingles hashed at a time, which bounds the memory a long text needs.
CHUNK = 1 << 15
SEED = 42
#: Fingerprints are linked up to this many differing bits, and cut into so many blocks of equal width.
MAX_DISTANCE, BLOCKS, WIDTH = 2, 4, 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Bitwise majority over the hashes of a text's word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, k, None) for k in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED))
    counts, total = np.zeros(64, dtype=np.int64), 0
    while len(block := np.fromiter(islice(hashes, CHUNK), dtype="<u8")):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        total += len(block)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def document_simhashes(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the ``simhash`` (long) of every row; a text without words has zero."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "simhash"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        hashed, f"id {kind}, simhash long")


def shared_blocks() -> list[tuple[int, ...]]:
    """Bit positions of every choice of blocks in which two close fingerprints agree at least once."""
    return [tuple(k for block in blocks for k in range(block * WIDTH, (block + 1) * WIDTH))
            for blocks in combinations(range(BLOCKS), BLOCKS - MAX_DISTANCE)]


def block_values() -> Column:
    """For each choice of blocks a hash of what ``simhash`` holds there."""
    return F.array(*(F.xxhash64(F.lit(k), F.col("simhash").bitwiseAND(F.lit(signed(sum(1 << b for b in held)))))
                     for k, held in enumerate(shared_blocks())))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (``simhash``, ``near``) that connect all distinct fingerprints at most two bits apart.

    Of four blocks of 16 bits, two that differ in at most two bits share at least two. Only
    fingerprints that share two blocks with another one go on. They are then filed under
    every value one bit flip away, outside the shared blocks. Two that differ in one or two
    bits meet under such a value, and any two that meet differ in two bits at most. A value
    therefore gathers 65 fingerprints at most, and linking each to the least of them loses no
    connection, however many close copies a text has.
    """
    filed = prints.select("simhash").distinct().select("simhash", F.posexplode(block_values()).alias("table", "value"))
    common = cut(filed.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value"))
    candidates = filed.join(common, "value").groupBy("simhash").agg(F.collect_set("table").alias("tables"))
    flips = F.array(*(F.array(F.lit(0).cast("long"), *(F.lit(signed(1 << b)).cast("long") for b in range(64) if b not in held))
                      for held in shared_blocks()))
    meeting = candidates.select("simhash", F.explode(F.array_distinct(F.flatten(
        F.transform("tables", lambda k: F.get(flips, k))))).alias("flip"))
    return (meeting.groupBy(F.col("simhash").bitwiseXOR(F.col("flip")).alias("value"))
            .agg(F.collect_set("simhash").alias("all")).where(F.size("all") > 1)
            .select(F.array_min("all").alias("near"), F.explode("all").alias("simhash"))
            .where((F.col("simhash") != F.col("near"))
                   & (F.bit_count(F.col("simhash").bitwiseXOR(F.col("near"))) <= MAX_DISTANCE))
            .select("simhash", "near").distinct())


def signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's long holds it."""
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits.

    Returns ``id``, ``simhash`` and ``component``, the least id that is reachable over close
    fingerprints. Equal fingerprints are folded before anything is compared. Null texts count
    as empty, texts without words share fingerprint zero, repeated rows are returned as often
    as they come, and a row without id takes part but names no group.
    """
    prints = cut(document_simhashes(docs, shingle_words, id_col, text_col))
    firsts = prints.groupBy("simhash").agg(F.min("id").alias("first"))
    groups = connected_components(close_pairs(prints), "simhash", "near").toDF("simhash", "root")
    rooted = firsts.join(groups, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(names, "root").select("simhash", "component")
    return prints.join(named, "simhash").select("id", "simhash", "component")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep the document with the least id of every near-duplicate group; columns stay as they are.

    Rows without id can't be named as copies and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    copies = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def fingerprint_text(column: str) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(F.col(column))), 16, "0")
