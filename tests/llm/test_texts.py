"""Operators that work text by text: encoding, chat formatting, extraction, fingerprints, classifiers."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm.bpe import decode_ids, encode_texts
from skytrace.llm.chat import conversation_digests, format_turns, read_back, text_parts
from skytrace.llm.fingerprints import balances, delete, fingerprint, insert, likeness
from skytrace.llm.html import Page, extract_main_text
from skytrace.llm.labelled import score_texts
from skytrace.llm.quality import fit_quality
from skytrace.llm.queries import vocabulary_path
from skytrace.llm.toxicity import fit_toxicity

DOCS = "doc_id long, text string, id string"


def test_encoding_matches_the_tokenizers_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up texts with odd letters, control characters and special tokens.
    texts = [None, "", "It's LOLOLOL aaaaaaa 1234!?", "ΑΣ é \x1cx\x85y <|endoftext|>z", "naïve 漢字 🎉" * 300]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    rows = {r["id"]: r for r in decode_ids(encode_texts(docs, vocabulary_path()), vocabulary_path()).collect()}
    assert rows == {r["id"]: r for r in encode_texts(docs, vocabulary_path(), decode=True).collect()}
    library = Tokenizer.from_file(vocabulary_path())
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[k]["ids"] == ids
        assert rows[k]["text"] == library.decode(ids, skip_special_tokens=False)


def test_chat_text_reads_back_and_masks_only_answers(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "a <|end|>\n\\"), (1, 1, "assistant", "<|turn|>\\<|"), (1, 2, "assistant", None), (2, None, None, "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("parts", text_parts(F.col("text")))
    formatted = format_turns(rows)
    told = [t for r in formatted.orderBy("conversation", "turn").collect() for t in read_back(r["formatted"])]
    assert told == [("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", ""), ("", "x")]
    found = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    assert found[1]["loss_sha256"] == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["loss_chars"]) == (3, len(turns[1][3]), 0)


def test_chat_attachments_become_placeholders(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 256), ("audio", None, "b.wav", None)]
    row = spark.createDataFrame([(1, 0, "user", parts)], "conv_id long, turn int, role string, "
                                "parts array<struct<type:string,text:string,ref:string,tokens:int>>")
    told = format_turns(row).first()
    assert "see<|image|><|audio|>" in told["formatted"]
    assert [tuple(a) for a in told["attachments"]] == [("image", "a.png", 256), ("audio", "b.wav", 1)]


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<head><title>t</title></head><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree"
            "<div class='ad'>Buy</div><p>four</p><div class=comments><p>first!</div></article><footer>f</footer><a hre")
    assert Page(page).main_text(set()) == "A & B\none two three\nfour"
    site = [(k, "http://h/x", f"<body><div class=x><p>same</p></div><div class=y><p>text {k}</p></div>") for k in range(8)]
    rows = spark.createDataFrame([*site, (8, None, None), (9, "http://h/", "")], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(rows).collect()}
    assert texts[3] == "text 3" and texts[8] == texts[9] == ""
    assert extract_main_text(rows.limit(0)).count() == 0


def test_main_text_is_found_in_common_layouts():
    """Made-up pages whose names or tags suggest less, or more, than they hold."""
    story = "".join(f"<p>Paragraph {k} of the story.</p>" for k in range(9))
    told = "\n".join(f"Paragraph {k} of the story." for k in range(9))
    menu = "<nav><a href=x>Home</a></nav>"
    pages = {
        f"{menu}<div class='content has-sidebar'><article>{story}</article></div><div class=sidebar>More</div>": told,
        f"<form action=x>{menu}<article>{story}</article><input name=q></form>": told,
        f"<form action=x>{menu}<div>{story}</div><div class=cookie-notice>We use cookies</div></form>": told,
        f"<article>{story}<div class='market-share'><p>Shares rose.</p></div><div class=social-share>Post it</div></article>": f"{told}\nShares rose.",
        f"{menu}<div class=text>{story}</div><article><a href=y>Read this too</a></article>": told,
        "<article><p>Short.</p></article><div class=ad>Buy a great many things today</div>": "Short.",
        "<article></article><div class=ad>Buy a great many things today</div>": "",
        f"<article><p>Short.</p><div class=comments>{story}</div></article>": "Short.",
    }
    for page, text in pages.items():
        assert Page(page).main_text(set()) == text, page


def test_fingerprints_add_up_in_any_order(spark):
    row = spark.createDataFrame([("a b c\nd e", "d e\na b c", "a b c", "d e", None)], "x string, y string, p string, q string, n string")
    x, y, p, q, n = (fingerprint(F.col(c)) for c in "xypqn")
    got = row.select((x == y).alias("order"), (insert(p, q) == x).alias("insert"), (delete(x, q) == p).alias("delete"),
                     (x == p).alias("same"), likeness(balances(x), balances(y)).alias("like"),
                     F.aggregate(n, F.lit(0).cast("long"), lambda a, b: a + b).alias("empty")).first()
    assert tuple(got) == (True, True, True, False, 1.0, 0)


def test_likeness_survives_an_inserted_word(spark):
    """One word put anywhere into a paragraph of 400 changes the piece around it alone."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdefghijklmnopqrst") for _ in range(6)) for _ in range(400)]
    rows = [(k, " ".join(words), " ".join([*words[:k], "inserted", *words[k:]])) for k in (0, 1, 200, 399, 400)]
    rows.append((1000, " ".join(words), " ".join(words[::-1])))
    left, right = (balances(fingerprint(F.col(c))) for c in "ab")
    told = {r["k"]: r["like"] for r in spark.createDataFrame(rows, "k int, a string, b string").select("k", likeness(left, right).alias("like")).collect()}
    assert told.pop(1000) < 0.5 and min(told.values()) >= 0.9


def test_toxicity_learns_pairs_of_words_that_tell_nothing_alone(spark):
    """Made-up texts with one word of each pair; only which two meet decides the label."""
    pick = random.Random(6)
    filler = ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    rows = []
    for k in range(3000):
        a, b = pick.randrange(2), pick.randrange(2)
        text = [*pick.sample(filler, 20), ("zorro", "zebra")[a], ("quilt", "quota")[b]]
        pick.shuffle(text)
        rows.append((k, " ".join(text), "x", int(a == b)))
    docs = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    labels = docs.select("doc_id", "toxic")
    scores = score_texts(docs.drop("toxic"), fit_toxicity(docs.drop("toxic"), labels)).where("held_out")
    right = scores.join(labels, scores["id"] == labels["doc_id"]).select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int")))
    assert right.first()[0] >= 0.9


def test_classifiers_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    for fit, label, least, wanted in ((fit_quality, "quality", 0.3, 0.95), (fit_toxicity, "toxic", 0.5, 0.9)):
        scores = score_texts(docs, fit(docs, labels)).where("held_out").withColumnRenamed("id", "doc_id").join(labels, "doc_id")
        right = scores.select(F.avg(((F.col("score") >= least).cast("int") == F.col(label)).cast("int"))).first()[0]
        assert right >= wanted
    odd = spark.createDataFrame([(None, None, ""), (1, "", ""), (1, "", "")], DOCS)
    for fit in (fit_quality, fit_toxicity):
        assert [r["score"] for r in score_texts(odd, fit(docs.limit(0), labels)).collect()] == [0.5] * 3
