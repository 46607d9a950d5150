"""Streaming review jobs. Duplicates and join matches can arrive arbitrarily late, so state is never evicted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.frames import run_concurrently
from marketloom.functions.times import DELIVERY_COL
from marketloom.streaming.history import History
from marketloom.streaming.job import (
    StreamJob,
    parse_batch_number,
    for_each_batch,
    create_checkpointed_writer,
)

REVIEW_DEDUP_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_answer_timestamp",
)


def dedupe_reviews(reviews: DataFrame, root: str) -> StreamJob:
    """Append each distinct combination of ``REVIEW_DEDUP_COLUMNS`` once to ``<root>/distinct_reviews``.

    State holds one row per review, so the session should use a disk-backed state store, as ``build_session`` does.
    """
    spark = reviews.sparkSession
    job_name = "distinct_reviews"
    deduped_df = reviews.select(*REVIEW_DEDUP_COLUMNS).dropDuplicates()
    path = f"{root}/{job_name}"
    writer = (
        create_checkpointed_writer(deduped_df, root, job_name)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(writer, lambda: spark.read.schema(deduped_df.schema).parquet(path))


def match_reviews(
    orders: DataFrame, reviews: DataFrame, root: str, within_days: int = 7
) -> StreamJob:
    """Left join deliveries to the reviews answered at most ``within_days`` days after delivery.

    The output columns are ``order_id, id, delivered_at, review_score``. An unmatched delivery has one
    row with null review columns. Spark's stream-stream outer join requires a watermark and would drop
    late rows. Instead, both sides are stored as they arrive, and each batch is joined to the other
    side's history for the days in its join window.
    """
    spark = orders.sparkSession
    job_name = "review_matches"

    def create_history(table_name: str, schema: str, timestamp_col: str) -> History:
        return History(
            spark,
            f"{root}/{table_name}",
            schema,
            slot=f"unix_date(date({timestamp_col}))",
        )

    deliveries = create_history(
        "deliveries", "order_id string, delivered_at timestamp_ntz", "delivered_at"
    )
    answers = create_history(
        "answers",
        "order_id string, id long, review_score int, answered_at timestamp_ntz",
        "answered_at",
    )
    matches = create_history(
        job_name,
        "order_id string, id long, delivered_at timestamp_ntz, review_score int",
        "delivered_at",
    )
    delivered_df = orders.selectExpr("order_id", f"{DELIVERY_COL} AS delivered_at")
    answered_df = reviews.selectExpr(
        "order_id", "id", "review_score", "review_answer_timestamp AS answered_at"
    )
    is_within_window = F.expr(
        f"answered_at BETWEEN delivered_at AND delivered_at + INTERVAL {within_days:d} DAYS"
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_id = parse_batch_number(batch_name)
        new_rows_by_side = {
            deliveries: batch_df.filter("delivered_at IS NOT NULL").select(
                *delivered_df.columns
            ),
            answers: batch_df.filter("answered_at IS NOT NULL").select(
                *answered_df.columns
            ),
        }
        run_concurrently(
            spark,
            lambda side: side.add(new_rows_by_side[side], batch_id),
            new_rows_by_side,
        )
        new_deliveries = deliveries.batch(batch_id)
        new_answers = answers.batch(batch_id)
        answer_days = new_deliveries.selectExpr(
            f"explode(sequence(slot, slot + {within_days}))"
        )
        delivery_days = new_answers.selectExpr(
            f"explode(sequence(slot - {within_days}, slot))"
        )
        new_delivery_pairs = new_deliveries.join(
            answers.look_up(answer_days, before=batch_id + 1), "order_id"
        )
        earlier_delivery_pairs = deliveries.look_up(
            delivery_days, before=batch_id
        ).join(new_answers, "order_id")
        matched_df = new_delivery_pairs.unionByName(earlier_delivery_pairs).filter(
            is_within_window
        )
        matches.add(matched_df.drop("answered_at", "slot"), batch_id)

    def read_result() -> DataFrame:
        # Avoid an outer join: Spark could not split the skewed partition if one order has most of the matches.
        matched_df = matches.read()
        unmatched_df = deliveries.read().join(
            matched_df.select("order_id").distinct(), "order_id", "left_anti"
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)

    events_df = delivered_df.unionByName(answered_df, allowMissingColumns=True).filter(
        "order_id IS NOT NULL"
    )
    return StreamJob(
        for_each_batch(events_df, root, job_name, process_batch), read_result
    )
