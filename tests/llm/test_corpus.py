"""Operators that compare documents, against brute force on small made-up corpora."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from skytrace.llm.components import connected_components
from skytrace.llm.decontaminate import MASKS, benchmark_overlaps, drop_contaminated, short_masks
from skytrace.llm.lines import dedup_lines, line_hashes, rare_words, similar, similar_lines, text_lines, word_letters
from skytrace.llm.simhash import keep_one_per_group, near_duplicate_groups, simhash
from skytrace.llm.substrings import remove_repeats

DOCS = "doc_id long, text string, id string, value string"


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, shared passages, periodic, empty and null texts, and a repeated row."""
    passage, long = words(1, 30), words(2, 400)
    texts = [" ".join(long), " ".join(long), " ".join([*long[:200], "other", *long[201:]]), " ".join([*words(3, 15), *passage]),
             " ".join([*passage, *words(4, 15)]), "a b c " * 20, "", None, " \n\t ", "one two", " ".join(passage[:19])]
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(3)


def test_substrings_match_brute_force(corpus):
    split = {r["doc_id"]: (r["text"] or "").split() for r in corpus.collect()}
    first, expected = {}, {}
    for doc, w in sorted(split.items()):
        for k in range(len(w) - 19):
            first.setdefault(tuple(w[k:k + 20]), (doc, k))
    for doc, w in split.items():
        gone = {k + j for k in range(len(w) - 19) if first[tuple(w[k:k + 20])] < (doc, k) for j in range(20)}
        expected[doc] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    rows = remove_repeats(corpus).collect()
    assert len(rows) == 12
    assert all((r["n_words"], r["n_removed"], r["kept"]) == expected[r["id"]] for r in rows)


def test_simhash_groups_match_brute_force(corpus):
    prints = {r["doc_id"]: simhash(r["text"], 3) for r in corpus.collect()}
    group = {d: d for d in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if ((prints[a] ^ prints[b]) & (2 ** 64 - 1)).bit_count() <= 2) for a in prints}
    rows = near_duplicate_groups(corpus).collect()
    assert len(rows) == 12 and all(r["component"] == group[r["id"]] for r in rows)
    kept = keep_one_per_group(corpus)
    assert kept.columns == corpus.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_benchmark_passages_survive_exchanged_words(spark):
    item = words(5, 25)
    changed = [w if k % 7 else "new" for k, w in enumerate(item)]
    docs = [(1, " ".join([*words(6, 40), *changed])), (2, " ".join(item[:8] + words(7, 40))), (3, None), (4, ""),
            (5, " ".join(item).upper() + "!"), (None, "x")]
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in docs], DOCS)
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    assert {(r["id"], r["item"]) for r in benchmark_overlaps(docs, benchmark).collect()} == {(1, 9), (5, 9)}
    assert drop_contaminated(docs, benchmark).count() == 4
    for a in range(13):
        for b in range(13):
            assert any(not {a - s, b - s} & set(m) for m in MASKS for s in range(13 - m[-1]))


def test_short_benchmark_items_are_found(spark):
    """Every allowed exchange in items of 4 to 12 words, and none beyond."""
    rows, items, expected = [], [], set()
    for n in range(4, 13):
        item, allowed = words(50 + n, n), n // 5 if n >= 8 else 0
        items.append((n, " ".join(item)))
        for count in (allowed, allowed + 1):
            for gone in combinations(range(n), count):
                text = [*words(70, 6), *("new" if k in gone else w for k, w in enumerate(item)), *words(71, 6)]
                rows.append((len(rows), " ".join(text), "x", "y"))
                if count == allowed:
                    expected.add((len(rows) - 1, n))
        assert all(any(not set(gone) & set(m) for m in short_masks(n)) for gone in combinations(range(n), allowed))
    found = benchmark_overlaps(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["id"], r["item"]) for r in found.collect()} == expected


def test_lines_keep_their_first_near_copy(spark):
    long = words(8, 300)
    near = " ".join([*long[:150], "changed", *long[151:]])
    docs = [(1, " ".join(long) + "\nshort line"), (2, "short line\n" + " ".join(long).upper()), (3, near + "\n" + " ".join(words(9, 9))),
            (4, None), (5, ""), (None, " ".join(long))]
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in docs], DOCS)
    left = {r["doc_id"]: r["text"] for r in dedup_lines(docs).collect()}
    assert left[1] == docs.where("doc_id = 1").first()["text"] and left[2] == "short line"
    assert left[3].endswith(" ".join(words(9, 9))) and left[4] is None and left[5] == "" and left[None] == " ".join(long)
    assert dedup_lines(docs).columns == docs.columns and dedup_lines(docs.limit(0)).count() == 0


def test_lines_that_differ_in_figures_and_signs_are_equal(spark):
    texts = ["Updated on 3 May 2019 by the night desk.", "updated  on 14 May 2021, by the night desk",
             "10 20 30 40 50", "10 21 32 43 50", "10 20 30 40 50"]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS)
    left = {r["doc_id"]: r["text"] for r in dedup_lines(docs).collect()}
    assert left == {0: texts[0], 1: "", 2: texts[2], 3: texts[3], 4: ""}


def test_lines_with_several_exchanged_words_are_found(spark):
    texts = [words(100 + k, 40) for k in range(20)]
    edited = [[w if k % 13 != 6 else "other" for k, w in enumerate(t)] for t in texts]
    docs = spark.createDataFrame([(k, " ".join(t), "x", "y") for k, t in enumerate([*texts, *edited])], DOCS)
    assert [r["doc_id"] for r in dedup_lines(docs).where("text != ''").orderBy("doc_id").collect()] == list(range(20))


def test_copies_of_short_and_of_unspaced_lines_are_found(spark):
    """Few words or none between spaces do not hide a copy; fragments such as "Yes." stay."""
    unspaced = "".join(chr(0x4E00 + 37 * k % 5000) for k in range(280))
    texts = ["click here for more", "Click here for more!", unspaced, unspaced, unspaced[:100] + "\u4e01" + unspaced[101:], "Yes.", "Yes."]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS)
    left = {r["doc_id"]: r["text"] for r in dedup_lines(docs).collect()}
    assert left == {0: texts[0], 1: "", 2: unspaced, 3: "", 4: "", 5: "Yes.", 6: "Yes."}


def test_line_fingerprints_are_word_majorities(spark):
    texts = [" ".join(words(k, n)) for k, n in ((10, 5), (11, 6), (12, 63), (13, 2000))]
    docs = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    hashes = {r["id"]: r["h"] for r in docs.select("id", F.transform(F.split("text", " "), lambda w: F.xxhash64(w)).alias("h")).collect()}
    for row in line_hashes(text_lines(docs)).collect():
        found = hashes[row["id"]]
        assert row["simhash"] % 2 ** 64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def test_similar_lines_differ_in_a_fifth_of_their_words_at_most(spark):
    base = words(14, 10)
    others = [base, [*base[:8], "x", "y"], [*base[:7], "x", "y", "z"], base[:8], base[2:] + ["x", "y"], [*base, "x", "y", "z"]]
    rows = spark.createDataFrame([(" ".join(base), " ".join(o)) for o in others], "a string, b string")
    told = rows.select(similar(word_letters(F.col("a")), word_letters(F.col("b"))).alias("near")).collect()
    assert [r["near"] for r in told] == [True, True, False, True, False, False]


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found if r["node"] != r["component"]} == {
        **{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}}


def test_no_unrelated_line_hides_similar_ones(spark):
    """Lines that quote one passage are found by what else they share, wherever their words differ."""
    passage, texts = words(200, 12), []
    for k in range(40):
        rest = words(300 + k, 18)
        edited = [w if n % 5 != k % 5 else "other" for n, w in enumerate([*rest, *passage])]
        texts += [[*rest, *passage], edited]
    texts += [["one", "two", "three", "four", *passage[:5]], ["one", "two", "three", "four", *passage[:4], "more", "words"]]
    docs = spark.createDataFrame([(k, " ".join(t), "x", "y") for k, t in enumerate(texts)], DOCS)
    assert [r["doc_id"] for r in dedup_lines(docs).where("text != ''").orderBy("doc_id").collect()] == list(range(0, 81, 2))


def test_similar_lines_are_connected_as_by_comparing_all_pairs(spark):
    """Made-up lines of few different words, edited at random, so that many unrelated ones share words."""
    pick, vocabulary, texts = random.Random(5), words(500, 300), set()
    for _ in range(60):
        base = [pick.choice(vocabulary) for _ in range(pick.choice([4, 5, 9, 14, 30, 150]))]
        for _ in range(4):
            edited = list(base)
            for _ in range(pick.randint(0, len(base) // 5 + 1)):
                at = pick.randrange(len(edited))
                edited[at:at + pick.randint(0, 1)] = pick.sample(vocabulary, pick.randint(0, 1))
            texts.add(" ".join(edited))
    docs = spark.createDataFrame([*enumerate(sorted(texts))], "id long, text string")
    firsts = line_hashes(text_lines(docs)).select("high", "letters").cache()
    pairs = firsts.join(firsts.toDF("near", "others"), F.col("high") < F.col("near")).where(similar(F.col("letters"), F.col("others")))
    expected, found = (sorted(connected_components(links, "high", "near").collect()) for links in (pairs, similar_lines(firsts)))
    assert found == expected and len(found) > 100
    assert rare_words(firsts).groupBy("high").count().agg(F.max("count")).first()[0] <= 33
