"""End-to-end pipeline tests on a corpus with one injected case per stage. The insult is synthetic test data."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from marketloom.frames import create_literal_df
from marketloom.sources.scratch import scratch_table
from tests.llm.samples import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)

SCHEMA = "doc_id long, text string, source string"


def write_corpus(spark, corpus_dir, rows, benchmark_rows=()) -> str:
    make_documents(spark, rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    create_literal_df(
        spark, list(benchmark_rows), "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    create_literal_df(
        spark, [(1, 0), (2, None)], "doc_id long, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    rng = random.Random(13)
    clean = [random_text(rng, 100) for _ in range(60)]
    benchmark_text = random_text(rng, 20)
    injected = [
        f"{random_text(rng, 50)} You utter moron.",
        clean[3],
        apply_random_edits(rng, clean[4], 1),
        f"{random_text(rng, 90)} {benchmark_text}",
    ]
    rows = [(i, text, "abc"[i % 3]) for i, text in enumerate(clean + injected)]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(0, benchmark_text)])

    docs, remaining_ids, removed_by_stage = (
        make_documents(spark, rows, SCHEMA),
        set(range(len(rows))),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, scratch_table(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        removed_by_stage[name] = remaining_ids - {row.doc_id for row in docs.collect()}
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "toxicity": {60},
        "exact_dedup": {3},
        "near_dedup": {62},
        "decontamination": {63},
    }

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= remaining_ids
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"a": 37.5, "b": 15, "c": 7.5}, abs=0.5
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, [(*row, None) for row in make_edge_case_rows()]),
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        [None, -7, 4, 5, 6, 6, 8, 9, 10, 11]
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0


def test_pipeline_resumes_from_stage_with_failed_write(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(spark, tmp_path, [(i, "text", "a") for i in range(10)])
    output_dir = tmp_path / "stages"

    def run_filters(*conditions):
        stages = [
            ("filter", lambda _, docs, __, condition=condition: docs.filter(condition))
            for condition in conditions
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_resumable(
                spark, corpus_dir, str(output_dir)
            ).collect()
        )

    failing_condition = "if(doc_id = 8, raise_error('stopped'), true)"
    with pytest.raises(Exception, match="stopped"):
        run_filters("doc_id > 3", failing_condition)
    assert [path.name for path in output_dir.glob("*-filter")] == ["1-filter"]
    assert run_filters(failing_condition, "doc_id % 2 = 0") == [4, 6, 8]
    assert run_filters(failing_condition, failing_condition, "false", "true") == []
