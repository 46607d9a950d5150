"""Tests for corpus queries on realistic tables against equivalent SQL, reference implementations or held-out labels."""

import html
import os
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import marketloom
from marketloom.llm import queries, queries_sql
from tests.compare import assert_same_rows, collect_rows, run_sql, fetch_sql_rows


def get_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        fetch_sql_rows(sample_dir, "SELECT doc_id, ifnull(text, '') FROM documents")
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.suffix_dedup, queries_sql.REPEATED_BYTES_SQL),
        (queries.near_dedup, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    actual_df, (columns, expected) = query(spark, sample_dir), run_sql(sample_dir, sql)
    assert actual_df.columns == columns
    assert_same_rows(collect_rows(actual_df), expected)


def test_decontamination_flags_exactly_the_documents_containing_benchmark_text(
    spark, sample_dir
):
    sql = "SELECT doc_id, EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text)) FROM documents"
    report_df = queries.decontamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(collect_rows(report_df), fetch_sql_rows(sample_dir, sql))


def test_sentence_dedup_removes_all_sentences_from_later_duplicates(
    spark, sample_dir, texts
):
    cleaned = dict(
        collect_rows(queries.sentence_dedup(spark, sample_dir).select("doc_id", "text"))
    )
    first_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_ids[text] != doc_id and len(text.split()) > 50
    ]
    assert (
        cleaned.keys() == texts.keys()
        and duplicate_ids
        and not any(cleaned[doc_id].strip() for doc_id in duplicate_ids)
    )


def test_toxicity_model_classifies_held_out_documents(spark, large_dir):
    labels = dict(fetch_sql_rows(large_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity(spark, large_dir).collect()
    assert all(
        row.held_out == (get_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_toxicity_training(
    spark, sample_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, sample_dir)


def test_source_mix_is_within_one_percent_of_each_target(spark, sample_dir, texts):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    totals = mix_pdf.groupby(["source", "source_size", "target"], as_index=False)[
        ["size", "taken"]
    ].sum()
    assert (
        sorted(mix_pdf.doc_id) == sorted(texts)
        and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    )
    assert (
        totals["size"] == totals.source_size
    ).all() and totals.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert totals.taken.tolist() == pytest.approx(totals.target.tolist(), rel=0.01)


def test_html_extraction_returns_article_text(spark, sample_dir):
    articles = fetch_sql_rows(
        sample_dir,
        "SELECT page_id, url, regexp_extract(html, '(?s)<article>.*</article>') FROM pages",
    )
    expected = [
        (*page, " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split()))
        for *page, body in articles
    ]
    assert_same_rows(
        collect_rows(queries.html_extraction(spark, sample_dir)),
        [(*row, len(row[2])) for row in expected],
    )


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, sample_dir)), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    rows = queries.lm_scores(spark, sample_dir).collect()
    sql = queries_sql.UNIGRAM_SCORES_SQL.replace(
        "$held_out", str([doc_id for doc_id in texts if get_fold(doc_id, 7) == 2])
    )
    assert_same_rows([row[:6] for row in rows], fetch_sql_rows(sample_dir, sql))
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_queries_run_without_package_installed_on_executors(data_root, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(marketloom.__file__).parents[1])!r})
from marketloom.frames import run_concurrently
from marketloom.llm import queries
from marketloom.session import build_session

spark = build_session("local[4]")
names = '''exact_dedup decontamination sentence_dedup suffix_dedup toxicity near_dedup source_mix html_extraction
    token_counts lm_scores'''.split()
run_concurrently(spark, lambda name: getattr(queries, name)(spark, sys.argv[1]).collect(), names)
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script, data_root / "sf0.001"],
        cwd=tmp_path,
        env=env,
        check=True,
    )
