"""Runnable corpus jobs: functions of (spark, folder of tables) over all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrace.llm import conversations, decontaminate, language, language_model, licenses, line_dedup, packing, quality, surrogates, token_files, toxicity, whitening
from ordertrace.llm.common import fold_of, read_table, stored
from ordertrace.llm.tokens import default_tokenizer


#: For trials; a real corpus needs a key of its own that stays secret.
TRIAL_KEY = "surrogates for trials"


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), TRIAL_KEY)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, by a model of six sevenths of them."""
    return language_model.held_out_scores(read_table(spark, folder, "documents"), fold_of(7) != 2)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where passages of the benchmark stand in documents."""
    return decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language.identify_language(read_table(spark, folder, "documents"), fold_of(5) != 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    machine = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels"), fold_of(5) != 0)
    scored = toxicity.score_toxicity(docs, machine)
    return scored.select("doc_id", F.coalesce(fold_of(5) == 0, F.lit(True)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that documents carry."""
    return licenses.find_notices(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fold_of(5) != 0)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces stand in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and digest each document's ids."""
    written = token_files.write_token_files(read_table(spark, folder, "documents"), default_tokenizer())
    docs = token_files.read_token_files(spark, written)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place on the eight components of greatest variance, scaled to unit variance."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"))
    # A long is too short for the deviations of very many rows; whole_deviation holds them all.
    return white.withColumn("whole_deviation", F.col("deviation")).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, how many went because ten documents or more have them, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repaired_conversations(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for each of the expected conversations."""
    judged = stored(conversations.judge_conversations(turns, expected), "repaired-conversations")
    digests = conversations.digest_turns(conversations.repair_turns(turns, judged)).withColumnRenamed("conv_id", "id")
    both = judged.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return both.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
