"""Load and merge late-arriving reviews, and restate the affected serving table rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.operators.joins import KeyProfile, flag_unknown_keys, salted_join
from orderloom.operators.lineage import cached, materialize
from orderloom.operators.ranking import replicate_rows
from orderloom.plans.etl.serving import (
    REPEATED_LINES,
    SERVING_SET,
    rebalance_by_month,
    with_serving_layout,
    serving_table,
    get_or_backfill_serving,
)
from orderloom.schemas import LINE_KEYS, REVIEWS, SERVING_TABLE
from orderloom.sinks.tables import Snapshot, Writes
from orderloom.sinks.upsert import KeyedTable
from orderloom.sources.review_files import (
    accepted_records,
    parse_review_files,
    rejected_records,
)
from orderloom.workspace import Workspace

# A review's current version has the latest answer timestamp; ties go to the higher score.
CURRENT_REVIEWS = KeyedTable(
    "reviews",
    keys=("review_id", "order_id"),
    version=("review_answer_timestamp", "review_score"),
)


def load_review_files(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the landed CSV files into the `accepted` table; malformed records go to `rejected`.

    A record is malformed if it has no order ID or does not have exactly five fields. Invalid scores
    and timestamps become null. Duplicates are kept; `merge_review_files` resolves them.
    """
    workspace = Workspace(spark, source)
    with cached(parse_review_files(workspace.shop.review_files)) as records:
        outputs = {
            "accepted": accepted_records(records).drop("landed_at"),
            "rejected": rejected_records(records),
        }
        return (
            workspace.tables("review_loads")
            .commit(Writes(replace=outputs))
            .read("accepted")
        )


def merge_review_files(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the landed files into the review table, which is seeded from the review export.

    The table keeps the latest version per review and order, so the merge is idempotent and
    independent of file order.
    """
    workspace = Workspace(spark, source)
    tables = workspace.tables("reviews")
    snapshot = tables.snapshot()
    if CURRENT_REVIEWS.name not in snapshot:
        exported_reviews = _versions(workspace.shop.reviews)
        snapshot = tables.commit(
            CURRENT_REVIEWS.upsert(snapshot, exported_reviews), on=snapshot
        )
    landed_reviews = _versions(
        accepted_records(parse_review_files(workspace.shop.review_files))
    )
    snapshot = tables.commit(
        CURRENT_REVIEWS.upsert(snapshot, materialize(landed_reviews)), on=snapshot
    )
    return snapshot.read(CURRENT_REVIEWS.name)


def restate_reviewed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the latest reviews to the orders in the landed files and return the serving table.

    Only folders containing an affected order are rewritten. The operation is idempotent.
    """
    return serving_table(restate_serving(Workspace(spark, source)))


def restate_serving(workspace: Workspace) -> Snapshot:
    shop = workspace.shop
    snapshot = get_or_backfill_serving(workspace)
    landed_reviews = accepted_records(parse_review_files(shop.review_files))
    landed_reviews = materialize(landed_reviews.select(*REVIEWS.names))
    affected_orders = materialize(landed_reviews.select("order_id").distinct())
    if KeyProfile(affected_orders, "order_id").fits_broadcast("order_id"):
        affected_orders = F.broadcast(affected_orders)

    def filter_affected(df: DataFrame, invert: bool = False) -> DataFrame:
        flagged_df = flag_unknown_keys(df, affected_orders, "order_id")
        return flagged_df.filter(F.col("unknown_order_id") == invert).drop(
            "unknown_order_id"
        )

    # Safe to collect: bounded by the number of folders in the commit manifest.
    folders_df = (
        filter_affected(snapshot.read_with_folder(SERVING_TABLE))
        .select("folder")
        .distinct()
    )
    folders = {row.folder for row in folders_df.collect()}
    if not folders:
        return snapshot

    existing_df = snapshot.read(SERVING_TABLE, folders)
    lines = _undo_review_fanout(filter_affected(existing_df), snapshot)
    reviews = CURRENT_REVIEWS.newest(
        _versions(filter_affected(shop.reviews).unionByName(landed_reviews))
    )
    scores = materialize(reviews.select("order_id", "review_score"))
    restated_df = rebalance_by_month(salted_join(lines, scores, "order_id", "left"))
    merged_df = filter_affected(existing_df, invert=True).unionByName(restated_df)
    writes = with_serving_layout(
        Writes(append={SERVING_TABLE: merged_df}, retire=folders)
    )
    return workspace.tables(SERVING_SET).commit(writes, on=snapshot)


def _undo_review_fanout(serving_df: DataFrame, stored: Snapshot) -> DataFrame:
    """Drop review scores and restore one row per message or per copy of a backfilled line.

    Offsets distinguish resent messages from review fan-out. Duplicate backfilled lines are
    restored from the counts recorded by the backfill.
    """
    lines = serving_df.drop("review_score").distinct()
    if REPEATED_LINES not in stored:
        return lines
    lines_with_counts = lines.join(stored.read(REPEATED_LINES), list(LINE_KEYS), "left")
    num_copies = F.coalesce(F.when(F.isnull("event_offset"), F.col("count")), F.lit(1))
    return replicate_rows(lines_with_counts, num_copies, "copy").drop("count", "copy")


def _versions(reviews: DataFrame) -> DataFrame:
    return reviews.select(*REVIEWS.names).dropna(subset=list(CURRENT_REVIEWS.keys))
