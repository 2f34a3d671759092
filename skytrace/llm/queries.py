"""Ready-to-run jobs over a folder of corpus tables, with production settings.

Each takes a session and the folder that holds ``documents``, ``labels``, ``pages``,
``conversations`` and ``benchmark``, one Parquet dataset each, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.bpe import encode_texts
from skytrace.llm.chat import conversation_digests, format_turns, text_parts
from skytrace.llm.decontaminate import benchmark_overlaps
from skytrace.llm.fingerprints import as_text, balances, fingerprint, likeness
from skytrace.llm.html import extract_main_text
from skytrace.llm.identifiers import KINDS, find_identifiers
from skytrace.llm.labelled import score_texts
from skytrace.llm.lines import dedup_lines
from skytrace.llm.quality import fit_quality
from skytrace.llm.repair import plan_repairs, repair_turns, turn_digests
from skytrace.llm.simhash import fingerprint_text, near_duplicate_groups
from skytrace.llm.substrings import remove_repeats
from skytrace.llm.toxicity import fit_toxicity
from skytrace.llm.whitening import whiten

#: Scores from which a document counts as toxic, and as good.
TOXIC_SCORE, GOOD_SCORE = 0.5, 0.3


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The word-end vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left after passages of 20 words that occur earlier were removed."""
    kept = remove_repeats(corpus_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its fingerprint and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), fingerprint_text("simhash").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def fingerprint_likeness(documents: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions, and how alike they and their successors are.

    ``documents`` has doc_id, text, edited_text and next_text; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    printed = documents.select("doc_id", F.length(text).alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
                               *(fingerprint(F.col(f"{c}text")).alias(f"{c}print") for c in ("", "edited_", "next_")))
    balanced = printed.select("*", *(balances(F.col(f"{c}print")).alias(f"{c}balance") for c in ("", "edited_", "next_")))

    def near(other: str):
        return F.when(F.col("print") == F.col(f"{other}_print"), 1.0).otherwise(
            likeness(F.col("balance"), F.col(f"{other}_balance")))

    return balanced.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
                           as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
                           near("edited").alias("near_edited"), near("next").alias("near_next"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is toxic."""
    documents = corpus_table(spark, data_dir, "documents")
    scores = score_texts(documents, fit_toxicity(documents, corpus_table(spark, data_dir, "labels")))
    return _predicted(scores, TOXIC_SCORE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is of good quality."""
    documents = corpus_table(spark, data_dir, "documents")
    scores = score_texts(documents, fit_quality(documents, corpus_table(spark, data_dir, "labels")))
    return _predicted(scores, GOOD_SCORE)


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= least).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with that item."""
    found = benchmark_overlaps(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "agreeing", "item_words")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text they decode to."""
    return token_digests(encode_texts(corpus_table(spark, data_dir, "documents"), vocabulary_path(), decode=True))


def token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that nearly repeat an earlier one."""
    return dedup_lines(corpus_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "text", F.length("text").cast("long").alias("n_chars"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the formatted text back and digest each conversation."""
    return conversation_digests(format_turns(conversations.withColumn("parts", text_parts(F.col("text")))))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    texts = extract_main_text(corpus_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding and component, the whitened value, with figures of the fit."""
    rows, fit = whiten(corpus_table(spark, data_dir, "embeddings"))
    explained = F.array(*map(F.lit, fit["explained"])).cast("array<double>")
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fit["n"]).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit["identity_error"]).alias("identity_error"))


def conversation_repairs(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of every conversation of ``conversations``.

    ``turns`` holds the turns to repair; a conversation without any is sound and empty.
    """
    plans = plan_repairs(turns)
    digests = turn_digests(repair_turns(turns, plans))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select(F.col("conv_id").alias("conversation")).distinct()
            .join(plans, "conversation", "left").join(digests, "conversation", "left")
            .select(F.col("conversation").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many identifiers stand in it undisguised, and where all of them are."""
    found = find_identifiers(corpus_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(F.col("id").alias("doc_id"), *map(count, KINDS), F.sha2(places(plain), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
