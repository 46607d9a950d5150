"""Test skew handling on tables in which a third of the rows share one id."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom.llm import mixing
from marketloom.llm.corpus import NO_ID
from marketloom.llm.ranges import ROW_STRIDE, with_base_offsets

N_ROWS = 9_000


def make_skewed_documents(spark, text_sql):
    return spark.range(0, N_ROWS, 1, 4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", f"{text_sql} AS text"
    )


@pytest.mark.parametrize("text", ["string(xxhash64(id))", "'the same'"])
def test_hot_id_offsets_are_ordered_and_spread_across_partitions(spark, text):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        with_base_offsets(make_skewed_documents(session, text))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    hot_rows = sorted(
        (row for row in rows if row.id == NO_ID), key=lambda row: row.base
    )
    assert len(rows) == N_ROWS
    assert [row.base for row in hot_rows] == [
        i * ROW_STRIDE for i in range(N_ROWS // 3)
    ]
    assert [row.data for row in hot_rows] == sorted(row.data for row in hot_rows)
    assert max(Counter(row.task for row in hot_rows).values()) < len(hot_rows) / 3


def test_mix_aggregates_hot_id_rows_before_filling_last_lot(spark, monkeypatch):
    original_fill_lot = mixing._fill_lot
    max_rows = 2 * mixing.MIN_LOT_DOCS

    def fill_lot_with_size_check(lot):
        if len(lot) > max_rows:
            raise ValueError(f"one task got {len(lot)} rows")
        return original_fill_lot(lot)

    monkeypatch.setattr(mixing, "_fill_lot", fill_lot_with_size_check)
    # The hot id has 90% of the words, so the cutoff for a 50% word budget falls within its lot.
    docs = make_skewed_documents(
        spark, "repeat('la ', if(id % 3 = 0, 18, 1))"
    ).withColumn("source", F.lit("web"))
    selection = (
        mixing.plan_mix(docs, {"web": 1}, total_words=30_000).selection().collect()
    )
    assert len(selection) == N_ROWS
    assert len({row.copies for row in selection if row.doc_id is None}) == 1
