"""Queries that run each operator with production settings on a directory with one ``<table>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df
from marketloom.llm.decontamination import contamination_report, find_leaks
from marketloom.llm.exact_dedup import duplicate_groups
from marketloom.llm.html_extraction import extract_main_text, fit_block_labeller
from marketloom.llm.lm_scoring import fit_language_model
from marketloom.llm.mixing import cycling_weights, plan_mix
from marketloom.llm.near_dedup import near_duplicate_groups
from marketloom.llm.sentence_dedup import remove_repeated_sentences
from marketloom.llm.suffix_dedup import remove_repeated_bytes
from marketloom.llm.token_counts import count_tokens
from marketloom.llm.toxicity import ToxicityModel, fit_toxicity
from marketloom.scaling.joins import null_safe_join
from marketloom.sources.tables import parquet_path

SOURCE_WEIGHTS = cycling_weights(5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
# (number of folds, index of the fold held out from training) for each model.
TOXICITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (7, 2)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(parquet_path(data_dir, table_name))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(*TOXICITY_FOLD))
    return fit_toxicity(read_table(spark, data_dir), labels)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document in its exact-duplicate group."""
    return duplicate_groups(read_table(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which item it overlaps most."""
    docs = read_table(spark, data_dir)
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    return remove_repeated_sentences(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "text",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scores = train_toxicity_model(spark, data_dir).score(read_table(spark, data_dir))
    return scores.select(
        "doc_id",
        _is_held_out(*TOXICITY_FOLD),
        "score",
        F.expr("CAST(score >= 0.5 AS int) AS predicted"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the retained document in each group."""
    return near_duplicate_groups(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a corpus-sized mix takes from each document, along with its source's target."""
    mix = plan_mix(read_table(spark, data_dir), SOURCE_WEIGHTS)
    target_rows = [
        (source, size, mix.targets[source]) for source, size in mix.source_sizes.items()
    ]
    targets = F.broadcast(
        create_literal_df(
            spark, target_rows, "source string, source_size long, target double"
        )
    )
    return null_safe_join(mix.selection(), targets, ["source"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context limit. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return count_tokens(read_table(spark, data_dir), path).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a language model trained on all but the held-out fold."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(*LANGUAGE_MODEL_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
