"""Order-independent document fingerprints that can be updated piece by piece.

Every paragraph is hashed into a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors modulo powers of two. Paragraphs can thus be added and taken away without
the rest of the document. Four numbers of the vector tell different documents apart; the
others count hash bits over the paragraph's pieces of a few words, and their dot product
estimates how much of two documents is the same. Words themselves say where a piece ends, so
that an inserted or deleted word changes the piece around it and no later one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers that tell documents apart, and their modulus.
EXACT, EXACT_MOD = 4, 1 << 32
#: 64 bit counts of 20 bits each, three to a number; whole numbers wrap at 60 bits.
BITS, LANE, PACKED = 64, 20, 22
LANE_MASK = (1 << LANE) - 1
PACKED_MOD = 1 << (3 * LANE)
#: Words of one paragraph up to one that ends in a letter of this choice, twelve at most.
PIECE = r"(?:\S++(?<![adhlptx048,])[^\S\n]++){0,11}\S++"


def fingerprint(text: Column) -> Column:
    """Fingerprint (array of long) of a text; a null text counts as empty, which is all zeros.

    Empty paragraphs count too, so that equal fingerprints mean the same paragraphs. Beyond a
    million pieces the likeness of a text loses accuracy, its identity does not.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n"))
    pairs = F.transform(paragraphs, lambda p: F.struct(F.xxhash64(p, F.lit(1)).alias("a"), F.xxhash64(F.lit(2), p).alias("b")))
    low = F.lit(EXACT_MOD - 1).cast("long")
    exact = F.aggregate(
        pairs, F.struct(*(F.lit(0).cast("long").alias(f"e{k}") for k in range(EXACT))),
        lambda s, h: F.struct(*((s[f"e{k}"] + F.shiftrightunsigned(h["a" if k < 2 else "b"], 32 * (k % 2)).bitwiseAND(low))
                                .bitwiseAND(low).alias(f"e{k}") for k in range(EXACT))),
        lambda s: F.array(*(s[f"e{k}"] for k in range(EXACT))))
    hashes = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
    lanes = F.lit(1 | 1 << LANE | 1 << 2 * LANE).cast("long")
    wrap = F.lit(PACKED_MOD - 1).cast("long")
    # Number k counts bits k, k + 20 and k + 40 of the hashes; the last two also hold bits 60 to 63.
    shifts = [*range(20), 60, 62]
    counted = F.aggregate(
        hashes, F.struct(F.lit(0).cast("long").alias("n"), *(F.lit(0).cast("long").alias(f"c{k}") for k in range(PACKED))),
        lambda s, h: F.struct((s["n"] + 1).alias("n"), *(
            (s[f"c{k}"] + (F.shiftrightunsigned(h, shift).bitwiseAND(lanes) if k < 20 else _last_bits(h, shift)))
            .bitwiseAND(wrap).alias(f"c{k}") for k, shift in enumerate(shifts))),
        lambda s: F.array(s["n"], *(s[f"c{k}"] for k in range(PACKED))))
    return F.concat(exact, counted)


def _last_bits(h: Column, shift: int) -> Column:
    two = F.shiftrightunsigned(h, shift)
    return two.bitwiseAND(F.lit(1).cast("long")) + F.shiftleft(F.shiftrightunsigned(two, 1).bitwiseAND(F.lit(1).cast("long")), LANE)


def _modulus(k: Column) -> Column:
    return F.when(k < EXACT, F.lit(EXACT_MOD).cast("long")).otherwise(F.lit(PACKED_MOD).cast("long"))


def insert(whole: Column, part: Column) -> Column:
    """Fingerprint of a document after the paragraphs behind ``part`` were added to it."""
    return F.transform(F.arrays_zip(whole.alias("a"), part.alias("b")), lambda x, k: F.pmod(x["a"] + x["b"], _modulus(k)))


def delete(whole: Column, part: Column) -> Column:
    """Fingerprint of a document after the paragraphs behind ``part`` were taken from it."""
    return F.transform(F.arrays_zip(whole.alias("a"), part.alias("b")), lambda x, k: F.pmod(x["a"] - x["b"], _modulus(k)))


def as_text(fingerprint: Column) -> Column:
    """Lowercase hexadecimal digits, the numbers separated by points."""
    return F.lower(F.array_join(F.transform(fingerprint, F.hex), "."))


def balances(fingerprint: Column) -> Column:
    """For each hash bit, how many more pieces have it than lack it."""
    packed = F.slice(fingerprint, EXACT + 2, PACKED)
    counts = F.flatten(F.transform(packed, lambda c, k: F.filter(F.array(
        c.bitwiseAND(F.lit(LANE_MASK).cast("long")), F.shiftrightunsigned(c, LANE).bitwiseAND(F.lit(LANE_MASK).cast("long")),
        F.when(k < 20, F.shiftrightunsigned(c, 2 * LANE).bitwiseAND(F.lit(LANE_MASK).cast("long")))), F.isnotnull)))
    return F.transform(counts, lambda c: (2 * c - F.element_at(fingerprint, EXACT + 1)).cast("double"))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of equal pieces in two balances, 0 to 1; 1 for two empty ones."""

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    both = dot(left, left) + dot(right, right)
    return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(left, right) / both)))
