"""Tests for streaming crash recovery and incremental processing of newly arriving data."""

from __future__ import annotations

from datetime import datetime

import pytest

from marketloom import model
from marketloom.frames import run_concurrently
from marketloom.plans import streams, streams_sql
from marketloom.sources.csv_records import ARCHIVE_SCHEMA
from marketloom.sources.stored_table import StoredTable
from marketloom.streaming import deliveries, history, replay, reviews, totals
from tests.builders import crashing, make_records, make_tables, temporary_settings
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

# Each crash occurs in the second micro-batch, after a write but before Spark commits the batch to the checkpoint.
CRASH_CASES = [
    (streams.stream_ingest_csv, "append_staged", 22),
    (streams.stream_order_status, "append_staged", 3),
    (streams.stream_order_status, "replace_staged", 3),
    (streams.stream_backfill_categories, "append_staged", 2),
    (streams.stream_daily_orders, "replace_staged", 2),
    (streams.stream_category_revenue, "replace_staged", 2),
    (streams.stream_payment_share, "replace_staged", 2),
    (streams.stream_delivery_speed, "replace_staged", 2),
    (streams.stream_match_reviews, "append_staged", 4),
    (streams.stream_match_reviews, "append_staged", 6),
]


@pytest.mark.parametrize(("job", "method", "at_call"), CRASH_CASES)
def test_stream_processes_records_exactly_once_after_crash(
    spark, odd_dir, tmp_path, job, method, at_call
):
    with crashing(StoredTable, method, at_call, after=True):
        job(spark, odd_dir, str(tmp_path))
    resumed_df = job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(resumed_df),
        fetch_sql_rows(odd_dir, getattr(streams_sql, job.__name__.upper())),
    )
    assert len(list(tmp_path.glob("_progress/*/commits/[0-9]*"))) == 3


class Inbox:
    """A streaming file source backed by a directory that tests append Parquet files to."""

    def __init__(self, spark, folder, schema: str):
        folder.mkdir()
        self.path = str(folder)
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def deliver(self, df) -> None:
        df.coalesce(1).write.mode("append").parquet(self.path)


def test_reviews_are_deduplicated_across_restarts(spark, tmp_path):
    source = Inbox(spark, tmp_path / "in", model.REVIEWS.schema)
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for lines in (
        ["r1,o1,5,,first,,2020-01-01", "r2"],
        ["r1,o1,5,,again,,2020-01-01", "r2", "r1,o1,4"],
    ):
        source.deliver(make_tables(spark, {model.REVIEWS: lines}).reviews)
        result = reviews.dedupe_reviews(source.stream, str(tmp_path)).catch_up()
    assert_same_rows(
        collect_rows(result),
        [
            ("r1", "o1", 5, datetime(2020, 1, 1)),
            ("r2", None, None, None),
            ("r1", "o1", 4, None),
        ],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_late_arriving_status_does_not_overwrite_newer_status(spark, tmp_path):
    source = Inbox(spark, tmp_path / "in", ARCHIVE_SCHEMA)
    orders = make_tables(spark, {model.ORDERS: ["o1,c,created"]}).orders
    records = make_records(
        spark,
        {model.ORDERS: ["o1,c,shipped,,,,,", "o1,c,delivered,,,,,", "o1,c,,,,,,"]},
    )
    for record_id, status in ((2, "delivered"), (1, "delivered"), (3, None)):
        source.deliver(records.filter(f"record_id = {record_id}"))
        assert collect_rows(
            deliveries.order_status(source.stream, orders, str(tmp_path)).catch_up()
        ) == [(status, 1)]


def test_match_reviews_joins_regardless_of_arrival_order(spark, tmp_path):
    order_source = Inbox(spark, tmp_path / "orders", model.ORDERS.schema)
    review_source = Inbox(spark, tmp_path / "reviews", model.REVIEWS.schema)
    tables = make_tables(
        spark,
        {
            model.ORDERS: ["early,c,,,,,2024-01-01", "late,c,,,,,2024-01-01"],
            model.REVIEWS: [
                ",late,1,,,,2024-01-01",
                ",early,2,,,,2024-01-08",
                ",early,3,,,,2024-01-08 00:00:00.000001",
            ],
        },
    )
    steps = [
        ("early", "late", [("early", None)]),
        ("late", "early", [("early", 2), ("late", 1)]),
    ]
    for order_id, reviewed_order_id, expected in steps:
        order_source.deliver(tables.orders.filter(f"order_id = '{order_id}'"))
        review_source.deliver(
            tables.reviews.filter(f"order_id = '{reviewed_order_id}'")
        )
        result = reviews.match_reviews(
            order_source.stream, review_source.stream, str(tmp_path)
        ).catch_up()
        assert_same_rows(
            collect_rows(result.select("order_id", "review_score")), expected
        )


def test_running_stream_overwrites_export_after_each_batch(spark, tmp_path):
    source = Inbox(spark, tmp_path / "in", model.PAYMENTS.schema)
    query = totals.payment_share(source.stream, str(tmp_path)).start(
        processingTime="100 milliseconds"
    )
    try:
        for line, expected in (
            ("o1,1,card", "card,1,100.00\n"),
            ("o2,1,slip", "card,1,50.00\nslip,1,50.00\n"),
        ):
            source.deliver(make_tables(spark, {model.PAYMENTS: [line]}).payments)
            query.processAllAvailable()
            assert (
                tmp_path / "payment_types_share.csv"
            ).read_text() == f"payment_type,cnt,pct\n{expected}"
    finally:
        query.stop()


def test_concurrent_streams_do_not_modify_session_config(spark, odd_dir, monkeypatch):
    original_conf, set_calls = spark.conf.getAll, []
    monkeypatch.setattr(
        type(spark.conf), "set", lambda _, *args: set_calls.append(args)
    )
    jobs = [
        streams.stream_payment_share,
        streams.stream_payment_share,
        streams.stream_dedupe_reviews,
    ]
    run_concurrently(
        spark, lambda index: jobs[index](spark, odd_dir).count(), range(len(jobs))
    )
    assert not set_calls and spark.conf.getAll == original_conf


def test_large_table_is_replayed_in_bounded_batches(spark, tmp_path, monkeypatch):
    spark.range(0, 6_000, 1, 6).write.parquet(path := str(tmp_path / "numbers"))
    monkeypatch.setattr(
        replay,
        "MAX_BATCH_BYTES",
        max(part.stat().st_size for part in tmp_path.glob("*/*.parquet")),
    )
    batch_sizes = []
    writer = replay.replay_as_stream(
        spark, path, "id long", str(tmp_path)
    ).writeStream.trigger(availableNow=True)
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).start().awaitTermination()
    assert batch_sizes == [1_000] * 6


@pytest.fixture
def rows_scanned(spark, monkeypatch) -> list[int]:
    """Record the number of rows read by the file scan for each ``History.look_up`` call."""
    original_look_up = history.History.look_up
    counts = []

    def look_up_with_metrics(*args, **kwargs):
        df = original_look_up(*args, **kwargs)
        with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        counts.append(scan.metrics().apply("numOutputRows").value())
        return df

    monkeypatch.setattr(history.History, "look_up", look_up_with_metrics)
    return counts


@pytest.mark.parametrize("n_changed", [1, 15, 300])
def test_status_update_scans_at_most_one_page_per_changed_order(
    spark, tmp_path, rows_scanned, n_changed
):
    source = Inbox(spark, tmp_path / "in", ARCHIVE_SCHEMA)
    source.deliver(
        make_records(
            spark,
            {
                model.ORDERS: [
                    f"{order_id},c,shipped,,,,," for order_id in range(n_changed)
                ]
            },
        )
    )
    orders = spark.range(1_000_000).selectExpr(
        "string(id) AS order_id", "'created' AS order_status"
    )
    result = deliveries.order_status(source.stream, orders, str(tmp_path)).catch_up()
    assert dict(collect_rows(result)) == {
        "created": 1_000_000 - n_changed,
        "shipped": n_changed,
    }
    assert 0 < sum(rows_scanned) <= 20_000 * n_changed


def test_late_review_scans_only_deliveries_in_one_week_window(
    spark, tmp_path, rows_scanned
):
    order_source = Inbox(
        spark,
        tmp_path / "orders",
        "order_id string, order_delivered_customer_date timestamp_ntz",
    )
    review_source = Inbox(spark, tmp_path / "reviews", model.REVIEWS.schema)
    delivery_date_expr = "CAST(DATE '2020-01-01' + int(id % 1000) AS timestamp_ntz) AS order_delivered_customer_date"
    order_source.deliver(
        spark.range(400_000).selectExpr("string(id) AS order_id", delivery_date_expr)
    )
    reviews.match_reviews(
        order_source.stream, review_source.stream, str(tmp_path)
    ).catch_up()
    review_source.deliver(
        make_tables(spark, {model.REVIEWS: [",1010,4,,,,2020-01-13"]}).reviews
    )
    result = reviews.match_reviews(
        order_source.stream, review_source.stream, str(tmp_path)
    ).catch_up()
    assert collect_rows(
        result.filter("id IS NOT NULL").select("order_id", "review_score")
    ) == [("1010", 4)]
    assert 0 < sum(rows_scanned) <= 20_000


def test_history_merges_runs_and_recovers_from_crash_during_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "RUNS_PER_MERGE", 2)

    def add_batches(batch_ids) -> history.History:
        store = history.History(spark, str(tmp_path), "id long", slot="int(id % 2)")
        for batch_id in batch_ids:
            store.add(spark.range(batch_id, batch_id + 1), batch_id)
        return store

    with crashing(StoredTable, "discard_own_batches", at_call=1):
        add_batches(range(3))
    store = add_batches(range(2, 9))
    assert sorted(collect_rows(store.read())) == [(row_id,) for row_id in range(9)]
    assert sorted(collect_rows(store.look_up(spark.range(1), before=8))) == [
        (0,),
        (2,),
        (4,),
        (6,),
    ]
    assert len({path.rpartition("/")[0] for path in store.read().inputFiles()}) == 2
