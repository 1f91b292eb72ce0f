"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import (
    chat,
    collocations,
    decontamination,
    html_text,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    ranked_search,
    sentencepieces,
)
from tunestar.llm.tables import documents, read_table


def model_file() -> str:
    """The merge-type SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, to compare tokenizer versions."""
    coded = sentencepieces.encode_and_decode(documents(spark, data_dir), model_file())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    rows = quality_rules.quality_verdicts(documents(spark, data_dir).select("doc_id", "text", "source"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_share"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it stays as the group's one document."""
    found = near_duplicates.near_duplicates(documents(spark, data_dir))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    return decontamination.benchmark_matches(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def removed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat lines of earlier ones, with the numbers of those lines."""
    return line_dedup.removed_by_document(documents(spark, data_dir))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered for each of its speakers."""
    return chat.perspectives(read_table(spark, data_dir, "conversations"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and digest of the personal data in every document."""
    found = personal_data.personal_data(documents(spark, data_dir))
    base = ("email", "ip", "card", "phone")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in base]
    digest = F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256")
    best = F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("highest_score")
    return found.select("doc_id", *counts, digest, listed(F.col("spans")).alias("spans"), best)


def license_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document, for filtering by terms of use."""
    found = licenses.license_labels(documents(spark, data_dir))
    base = F.transform("places", lambda p: p["label"])
    words = F.transform("places", lambda p: p["word"])

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, "notices")).alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is never learned from."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = quality_classifier.fit(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = quality_classifier.scores(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mined_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases that hold together in each language, for a vocabulary of terms and to spot boilerplate."""
    return collocations.collocations(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every training sequence that the documents are cut into."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.packed(documents(spark, data_dir), ranks)
    return rows.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see what the corpus teaches about it."""
    return ranked_search.best_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
