"""Build a training mix from raw documents in five stages, each run on the full output of the previous one.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage preserves
its input columns, regardless of their names, and the last adds ``copy_no``. Text is never truncated, null text is
treated as empty, null ids sort first, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm.decontamination import drop_contaminated
from marketloom.llm.exact_dedup import drop_exact_duplicates
from marketloom.llm.mixing import plan_mix
from marketloom.llm.near_dedup import drop_near_duplicates
from marketloom.llm.queries import SOURCE_WEIGHTS, read_table, train_toxicity_model
from marketloom.llm.toxicity import drop_toxic
from marketloom.sources.filesystem import FileSystem
from marketloom.sources.scratch import scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity >= 0.5, scoring each text independently with a model trained on ``labels``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Also applies to empty texts and identical rows."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep all rows with the smallest id in each near-duplicate cluster. Texts without words are retained."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, along with all rows that share their id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights. Null counts as a source; texts without words are excluded."""
    return plan_mix(docs, SOURCE_WEIGHTS).take(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but save each stage's output to ``<output_dir>/<number>-<name>`` so it outlives the application.

    A stage's directory appears only once it is fully written, and a rerun resumes from the first missing stage.
    Completed stages are not checked against the input tables, so use a new ``output_dir`` if the inputs change.
    """
    fs = FileSystem(spark, output_dir)
    docs = read_table(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_output_dir = f"{output_dir}/{stage_number}-{name}"
        if not fs.exists(stage_output_dir):
            with fs.staging_folder(output_dir) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
                fs.rename(staging_dir, stage_output_dir)
        docs = spark.read.parquet(stage_output_dir)
    return docs
