"""Removal of lines that say nearly the same as an earlier line of the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.components import connected_components, cut, cut_for_now

#: Lines with fewer words and fewer characters are fragments that texts share by nature; they stay.
LEAST_WORDS, LEAST_LENGTH = 5, 16
ENOUGH = rf"^(\S+ ){{{LEAST_WORDS - 1}}}\S"
#: Scripts that are written without spaces; each of their characters counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
#: Digits, punctuation and extra white space. Single spaces don't match, and small letters are told first.
SIGNS = r" *+[^a-z \n\p{L}\p{M}][^a-z\n\p{L}\p{M}]*+| {2,}"
#: At most one word in so many may change between similar lines.
WORDS_PER_CHANGE = 5
#: Words are counted in so many bins.
BINS = 1 << 17
#: What lines are compared by before their words are, and about how many rows are compared at once.
FILED = "value int, size int, place int, high long, low long, top long"
COLUMNS = ["value", "size", "place", "high", "low", "top"]
ROWS_AT_ONCE = 300_000


def with_column_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later filters read instead of computing it again."""
    return frame.select("*", F.explode(F.array(value)).alias(name))


def long_enough(line: str) -> Column:
    return F.col(line).rlike(ENOUGH) | (F.length(line) >= LEAST_LENGTH)


def text_lines(docs: DataFrame) -> DataFrame:
    """All lines long enough to compare: ``id``, ``number`` and the normalised ``line``.

    Lines become lower case without digits and punctuation, their words joined by one space. One
    that has too few words then, such as a row of figures, keeps them.
    """
    letters = F.regexp_replace(F.lower("text"), SIGNS, " ")
    both = F.arrays_zip(F.split("text", "\n").alias("raw"), F.split(letters, "\n").alias("letters"))
    lines = docs.select("id", F.posexplode(both).alias("number", "both"))
    spaced = F.trim("both.letters")
    # Only scripts of three bytes a character can be unspaced, so others skip the search for them.
    unspaced = F.octet_length(spaced) > 2 * F.length(spaced)
    apart = F.trim(F.regexp_replace(F.regexp_replace(spaced, UNSPACED, " $1 "), " +", " "))
    lines = with_column_once(lines, "words", F.when(unspaced, apart).otherwise(spaced))
    whole = F.trim(F.regexp_replace(F.lower("both.raw"), r"[\s\p{Z}]+", " "))
    lines = with_column_once(lines, "line", F.when(long_enough("words"), F.col("words")).otherwise(whole))
    return lines.where(long_enough("line")).select("id", "number", "line")


def majorities(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every line the bits that are set in over half of its words' hashes."""
    ends = np.append(starts[1:], len(hashes))
    words, most = hashes.view(np.uint64), np.empty((len(starts), 64), bool)
    before = np.zeros(len(hashes) + 1, np.int32)
    for bit in range(64):
        np.cumsum((words >> np.uint64(bit)).astype(np.uint8) & 1, dtype=np.int32, out=before[1:])
        most[:, bit] = 2 * (before[ends] - before[starts]) > ends - starts
    return np.packbits(most, axis=1, bitorder="little").view("<i8").ravel()


def line_hashes(lines: DataFrame) -> DataFrame:
    """The lines with a hash, their ``simhash`` and a letter for each word in place of the text.

    The fingerprint has for every bit the majority over the words' hashes. Lines are equal if both
    their hash and their fingerprint are.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = batch.column("hashes")
                starts = words.offsets.to_numpy()[:-1].astype(np.int64)
                prints = majorities(words.flatten().to_numpy(), starts - starts[0])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints)], [*batch.schema.names[:-1], "simhash"])

    rows = lines.select("id", "number", F.xxhash64("line").alias("high"), word_letters(F.col("line")).alias("letters"),
                        F.transform(F.split("line", " "), lambda w: F.xxhash64(w)).alias("hashes"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, number int, high long, letters string, simhash long")


def word_letters(line: Column) -> Column:
    """The line with one letter for each word, so that edit distance counts words.

    Letters are of four bytes: their two halves in UTF-16 hold ten bits of the word's hash each.
    """

    def halves(word: Column) -> Column:
        code = F.xxhash64(word)
        return F.hex(F.lit(0xD800DC00) + F.shiftleft(code.bitwiseAND(F.lit(0xFFC00)), 6) + code.bitwiseAND(F.lit(0x3FF)))

    return F.decode(F.unhex(F.array_join(F.transform(F.split(line, " "), halves), "")), "UTF-16BE")


def similar(left: Column, right: Column) -> Column:
    """Whether at most a fifth of the longer line's words must change to turn one into the other."""
    most = F.floor(F.greatest(F.length(left), F.length(right)) / WORDS_PER_CHANGE + 1e-9).cast("int")
    return F.call_function("levenshtein", left, right, most) >= 0


def word_codes(letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all lines as numbers of 20 bits, and where each line starts and ends."""
    offsets = np.frombuffer(letters.buffers()[1], np.int32)[letters.offset:letters.offset + len(letters) + 1].astype(np.int64)
    coded = np.frombuffer(letters.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].view("<u4")
    bits = (coded >> 24 & 63) | (coded >> 16 & 63) << 6 | (coded >> 8 & 63) << 12 | (coded & 7) << 18
    return bits.astype(np.int64) - 0x10000, (offsets - offsets[0]) // 4


def word_counts(firsts: DataFrame) -> np.ndarray:
    """About how often words occur: their number in each of a fixed number of bins."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS, np.int64)
        for batch in batches:
            if batch.num_rows:
                counts += np.bincount(word_codes(batch.column(0))[0] % BINS, minlength=BINS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bin", "n"])

    found = firsts.select("letters").mapInArrow(counted, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BINS, np.int64)
    counts[found["bin"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def rare_words(firsts: DataFrame) -> DataFrame:
    """Every line (``high``) with its rarest words as ``value``, enough that similar lines share one.

    At most a fifth of a line's words are missing in a similar one. If words are put in the same
    order everywhere, the first word that both lines have comes after missing ones only. The order
    is from rare to frequent, so that few unrelated lines meet. Any order finds all similar lines.

    ``low`` and ``top`` tell for 128 classes of words whether the line has an odd number of them. One
    changed word alters two of these bits at most. ``place`` is the word's place in the line, 65,535 if it
    has several or a later one.
    """
    # Classes of frequency, four for each doubling.
    classes = np.ceil(4 * np.log2(word_counts(firsts) + 1)).astype(np.int64)

    def filed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, edges = word_codes(batch.column("letters"))
            sizes = np.diff(edges)
            line = np.repeat(np.arange(len(sizes)), sizes)
            mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(57)
            bits = np.uint64(1) << (mixed & np.uint64(63))
            odd = [np.bitwise_xor.reduceat(np.where(mixed >> np.uint64(6) == half, bits, np.uint64(0)), edges[:-1]) for half in (0, 1)]
            place = np.minimum(np.arange(len(line)) - edges[line], 0xFFFF)
            order = np.sort(line << 44 | classes[codes % BINS] << 36 | codes << 16 | place)
            new = np.append(True, order[1:] >> 16 != order[:-1] >> 16)
            once = new & np.append(new[1:], True) & (order & 0xFFFF < 0xFFFF)
            order = np.where(once, order, order | 0xFFFF)[new]
            line = order >> 44
            missing = sizes // WORDS_PER_CHANGE
            kept = (np.arange(len(line)) - np.searchsorted(line, np.arange(len(sizes)))[line] <= missing[line]) & (sizes[line] >= WORDS_PER_CHANGE - 1)
            line, value, place = line[kept], order[kept] >> 16 & 0xFFFFF, order[kept] & 0xFFFF
            yield pa.RecordBatch.from_arrays(
                [pa.array(value.astype(np.int32)), pa.array(sizes[line].astype(np.int32)), pa.array(place.astype(np.int32)), batch.column("high").take(pa.array(line)),
                 *(pa.array(half.view(np.int64)[line]) for half in odd)], COLUMNS)

    return firsts.select("high", "letters").mapInArrow(filed, FILED)


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of many rows at a time, so that rows with the same ``value`` stay together."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        value = batch.column("value").to_numpy()
        if rows >= ROWS_AT_ONCE and (value[-1] != held[-1].column("value")[-1].as_py()):
            start = int(np.searchsorted(value != held[-1].column("value")[-1].as_py(), True))
            yield columns([*held, batch.slice(0, start)])
            held, rows, batch = [], 0, batch.slice(start)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield columns(held)


def columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    held = {name: table.column(name).to_numpy() for name in table.column_names}
    # Set bits of negative numbers are counted without their sign.
    return held | {name: held[name].view(np.uint64) for name in ("low", "top")}


def likely_pairs(rows: dict[str, np.ndarray], left: np.ndarray, step: int) -> np.ndarray:
    """Those rows of ``left`` that may be similar to the row ``step`` places on.

    Words must be added or removed where the shared word has another distance from the lines'
    starts or ends. Each of these changes alters one bit, and each exchanged word two.
    """
    size, place, right = rows["size"], rows["place"], left + step
    longer, moved = size[right] - size[left], place[right] - place[left]
    known = (place[left] < 0xFFFF) & (place[right] < 0xFFFF)
    shifted = np.where(known, np.abs(moved) + np.abs(longer - moved), longer)
    changes = size[right] // WORDS_PER_CHANGE
    near = shifted <= changes
    left, right, most = left[near], right[near], (2 * changes - shifted)[near]
    return left[np.bitwise_count(rows["low"][left] ^ rows["low"][right]).astype(np.int32)
                + np.bitwise_count(rows["top"][left] ^ rows["top"][right]) <= most]


def steps(rows: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For every distance the rows that have another of the same value and a fitting size so far behind them."""
    value, size = rows["value"], rows["size"]
    left, step = np.arange(len(value)), 1
    while True:
        left = left[:np.searchsorted(left, len(value) - step)]
        # Sizes rise within a value, so a row that finds no partner here has none further on.
        left = left[(value[left] == value[left + step]) & (WORDS_PER_CHANGE * (size[left + step] - size[left]) <= size[left + step])]
        if not len(left):
            return
        yield step, left
        step += 1


def first_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with the nearest one before it that may be similar; rows that have more such lines come again without one."""
    for rows in whole_groups(batches):
        linked, more = np.full(len(rows["value"]), -1), np.zeros(len(rows["value"]), bool)
        for step, left in steps(rows):
            left = likely_pairs(rows, left[~(more[left] & more[left + step])], step)
            new = linked[left + step] < 0
            linked[left[new] + step] = left[new]
            more[left[~new]] = more[left[~new] + step] = True
        ends = np.flatnonzero(linked >= 0)
        more = np.flatnonzero(more)
        taken = np.concatenate([ends, more])
        near = pa.array(np.concatenate([rows["high"][linked[ends]], np.zeros(len(more), np.int64)]), mask=np.arange(len(taken)) >= len(ends))
        yield pa.RecordBatch.from_arrays([*(pa.array(rows[name][taken].view(f"i{rows[name].itemsize}")) for name in COLUMNS), near], [*COLUMNS, "near"])


def further_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of lines that may be similar and are in different groups."""
    for rows in whole_groups(batches):
        for step, left in steps(rows):
            left = likely_pairs(rows, left[rows["group"][left] != rows["group"][left + step]], step)
            yield pa.RecordBatch.from_arrays([pa.array(rows["high"][left]), pa.array(rows["high"][left + step])], ["high", "near"])


def by_value(rows: DataFrame) -> DataFrame:
    return rows.repartition("value").sortWithinPartitions("value", "size")


def checked_pairs(pairs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Those ``pairs`` (``high``, ``near``) whose lines are similar."""
    pairs = cut(pairs.select(F.least("high", "near").alias("high"), F.greatest("high", "near").alias("near")).distinct())
    # Most lines are in no pair, so only the others' letters take part in the joins.
    named = pairs.select("high").union(pairs.select("near")).distinct()
    letters = cut(firsts.select("high", "letters").join(named, "high", "left_semi"))
    return (pairs.join(letters, "high").join(letters.toDF("near", "others"), "near")
            .where(similar(F.col("letters"), F.col("others"))).select("high", "near"))


def similar_lines(firsts: DataFrame) -> DataFrame:
    """Links (``high``, ``near``) that connect all different lines that are similar, directly or through others.

    Of the lines that share a rare word, each is first compared with one that may be similar, which
    connects most copies of a line however many there are. Then all that may be similar and are not
    connected yet are compared with each other.
    """
    found = cut(by_value(rare_words(firsts)).mapInArrow(first_links, f"{FILED}, near long"))
    near = cut(checked_pairs(found.where("near is not null").select("high", "near"), firsts))
    groups = connected_components(near, "high", "near").toDF("high", "group")
    together = Window.partitionBy("value")
    apart = (found.where("near is null").drop("near").join(groups, "high", "left").withColumn("group", F.coalesce("group", "high"))
             .withColumns({"first": F.min("group").over(together), "last": F.max("group").over(together)})
             .where("first < last").select(*COLUMNS, "group"))
    return near.union(checked_pairs(by_value(apart).mapInArrow(further_links, "high long, near long"), firsts))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Line ``numbers`` to remove for each ``id``.

    Equal lines are folded before different ones are compared. Connected lines are one group,
    of which only the first occurrence (least id, then line number) stays.
    """
    lettered, free = cut_for_now(line_hashes(text_lines(docs)))
    place = F.struct("id", "number")
    firsts = cut(lettered.groupBy("high", "simhash").agg(F.min(place).alias("place"), F.count("*").alias("n"), F.min("letters").alias("letters")))
    lines = cut(lettered.select("id", "number", "high", "simhash"))
    free()
    groups = connected_components(similar_lines(firsts), "high", "near").toDF("high", "group")
    named = firsts.select("high", "simhash", "place", "n").join(groups, "high", "left").withColumn("group", F.coalesce("group", "high"))
    roots = named.groupBy("group").agg(F.min("place").alias("first"), F.sum("n").alias("all")).where("all > 1")
    kept = named.join(roots, "group").select("high", "simhash", "first")
    return (lines.join(kept, ["high", "simhash"]).where(place > F.col("first"))
            .groupBy("id").agg(F.collect_set("number").alias("numbers")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one; other columns stay as they are.

    Lines are near when, without case, digits and punctuation, at least 80% of their words
    agree in order, and all such lines are found. Lines of fewer than five words and
    16 characters stay. A null text stays null, repeated rows
    are one document and each is returned, and a row without id is returned as it is.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gone = cut(repeated_lines(texts)).select(F.col("id").alias("__id"), F.col("numbers").alias("__numbers"))
    left = F.filter(F.split(F.col(text_col), "\n"), lambda line, k: ~F.array_contains("__numbers", k))
    text = F.when(F.col("__numbers").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    return (docs.join(gone, docs[id_col] == gone["__id"], "left")
            .select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns)))
