"""Streaming joins between order messages and incoming reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.files import Journal
from orderloom.operators.joins import (
    salt_join_sides,
    find_hot_keys,
    salt_buckets_for_key,
    filter_to_batch_keys,
)
from orderloom.operators.ranking import range_bucket, running_totals_by_range
from orderloom.schemas import PURCHASED_AT
from orderloom.sinks.tables import Writes
from orderloom.sources.review_files import accepted_records, parse_review_files
from orderloom.streaming.job import MicroBatch, StreamJob
from orderloom.workspace import Workspace

ANSWER_WINDOW = "INTERVAL 720 HOURS"

# Any order may become a hot key later, so every order is salted on both sides of the join.
# N buckets per side spread its matches over N^2 join keys, at the cost of N times the state.
BASE_SALT_BUCKETS = 4

_REVIEW_AGGREGATE_COLUMNS = ("known_reviews", "scores", "score_sum")


def stream_review_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Join the order and review streams, keeping reviews answered within 30 days of purchase.

    Either stream may lag by any amount, so there is no watermark and both sides stay in state.
    """
    job = StreamJob(Workspace(spark, source), "review_matches")
    events = job.events().select("event_offset", "order_id", PURCHASED_AT).dropna()
    reviews = job.workspace.shop.review_stream(job.workspace.config.topic)
    reviews = reviews.dropna(subset=["order_id", "review_answer_timestamp"])

    # Join state cannot be re-salted, so only orders that are hot on the first run get more buckets.
    layout = Journal(spark, f"{job.position}/layout").decide_once(
        lambda: _build_salting_layout(job.workspace)
    )

    def get_bucket_count(side: str) -> Column:
        return F.greatest(
            salt_buckets_for_key("order_id", layout[side]),
            F.lit(layout["standing_lanes"]),
        )

    event_cols = events.columns
    review_cols = reviews.columns
    events, reviews = salt_join_sides(
        events, reviews, get_bucket_count("busy"), "event_lane", event_cols
    )
    reviews, events = salt_join_sides(
        reviews, events, get_bucket_count("reviewed"), "review_lane", review_cols
    )
    join_keys = ["order_id", "event_lane", "review_lane"]

    in_answer_window = F.col("review_answer_timestamp").between(
        F.col(PURCHASED_AT), F.col(PURCHASED_AT) + F.expr(ANSWER_WINDOW)
    )
    matches = (
        _mark_non_nullable(events, *join_keys, "event_offset", PURCHASED_AT)
        .join(
            _mark_non_nullable(reviews, *join_keys, "review_answer_timestamp"),
            join_keys,
        )
        .filter(in_answer_window)
        .select(
            "event_offset",
            "order_id",
            "review_id",
            "review_score",
            "review_answer_timestamp",
        )
    )
    return job.run(matches, lambda batch: Writes(append={"matches": batch.rows})).read(
        "matches"
    )


def _mark_non_nullable(rows: DataFrame, *columns: str) -> DataFrame:
    """Mark columns that contain no nulls as non-nullable in the schema.

    Spark infers this only for non-empty batches, so it would otherwise reject its checkpointed
    join state when restarted on an empty batch.
    """
    zeros = {name: F.lit(0).cast(rows.schema[name].dataType) for name in columns}
    return rows.withColumns(
        {name: F.coalesce(name, zero) for name, zero in zeros.items()}
    )


def _build_salting_layout(workspace: Workspace) -> dict:
    messages = workspace.topic.read()
    order_id = F.from_json(F.col("value").cast("string"), "order_id string")["order_id"]
    return {
        "standing_lanes": BASE_SALT_BUCKETS,
        "busy": find_hot_keys(messages, "value", derive=order_id),
        "reviewed": find_hot_keys(workspace.shop.raw_reviews, "order_id"),
    }


def stream_reviews_as_of_arrival(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each message with its order's review count and mean score as of its arrival time.

    This covers exported reviews and records from files that had landed by then. Every batch checks
    for new files and parses each only once. Because the cutoff uses file landing times, replaying
    old messages reproduces the live result.
    """
    job = StreamJob(Workspace(spark, source), "reviews_as_of_arrival")
    shop = job.workspace.shop

    def process_batch(batch: MicroBatch) -> Writes:
        events = batch.cache(batch.rows)
        new_files = _unprocessed_files(batch, shop.review_files)
        records = accepted_records(parse_review_files(new_files))
        new_totals = batch.cache(
            records.groupBy("order_id", "landed_at").agg(*_review_aggregates())
        )
        landed = new_totals.unionByName(
            batch.stored.read_or_empty("landed_reviews", new_totals.schema)
        )
        exported = (
            batch.lookups().review_totals().toDF("order_id", *_REVIEW_AGGREGATE_COLUMNS)
        )
        landed = filter_to_batch_keys(landed, events, "order_id")
        review_totals = landed.unionByName(exported, allowMissingColumns=True)
        outputs = {
            "events": _review_totals_as_of_arrival(batch, events, review_totals),
            "landed_reviews": new_totals,
            "taken_files": new_files.select("file_id"),
        }
        return Writes(append=outputs, looked_up_by={"landed_reviews": "order_id"})

    events = job.events().select("event_offset", "order_id", "event_time").dropna()
    return job.run(events, process_batch).read("events")


def _review_aggregates() -> list[Column]:
    aggregates = (F.count("*"), F.count("review_score"), F.sum("review_score"))
    return [agg.alias(name) for agg, name in zip(aggregates, _REVIEW_AGGREGATE_COLUMNS)]


def _unprocessed_files(batch: MicroBatch, files: DataFrame) -> DataFrame:
    if "taken_files" not in batch.stored:
        return files
    new_files = files.join(batch.stored.read("taken_files"), "file_id", "left_anti")
    # The landing time predicate is pushed down to the scan, which then skips reading old files.
    earliest = new_files.agg(F.min(F.unix_micros("landed_at"))).first()[0]
    return new_files.filter(
        F.col("landed_at") >= F.timestamp_micros(F.lit(earliest).cast("bigint"))
    )


def _review_totals_as_of_arrival(
    batch: MicroBatch, events: DataFrame, review_totals: DataFrame
) -> DataFrame:
    """Compute point-in-time review totals as running sums per order to avoid a many-to-many join."""
    timeline = (
        review_totals.withColumnRenamed("landed_at", "event_time")
        .unionByName(events, allowMissingColumns=True)
        .fillna(0, list(_REVIEW_AGGREGATE_COLUMNS))
        .withColumn("range", range_bucket(events, F.unix_micros("event_time")))
    )
    running_totals = running_totals_by_range(
        batch.cache(timeline),
        per=["order_id"],
        ranges="range",
        order_by=[F.asc_nulls_first("event_time")],
        totals={name: F.col(name) for name in _REVIEW_AGGREGATE_COLUMNS},
    )
    avg_score = F.try_divide("score_sum", "scores").alias("avg_review_score")
    messages = running_totals.dropna(subset="event_offset")
    return messages.select("event_offset", "order_id", "known_reviews", avg_score)
