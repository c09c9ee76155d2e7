"""Incremental dashboard updates during ingestion, without rescanning the serving table."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.operators.places import ALL_LOCATIONS, PRESETS, LocationFilter, Views
from orderloom.operators.sales import sales_from_serving
from orderloom.plans.dashboard import sheets
from orderloom.plans.dashboard.filters import publish_controls
from orderloom.plans.etl.serving import SERVING_SET
from orderloom.schemas import CATEGORY, LOCATION_COLUMNS, SERVING_TABLE
from orderloom.sinks.tables import Snapshot, Writes
from orderloom.sources.shop import Shop
from orderloom.streaming.ingest import Arrival, ingest
from orderloom.streaming.job import MicroBatch, StreamJob
from orderloom.streaming.totals import COUNTED_IDS, TOTALS, add_to_totals, count_new_ids
from orderloom.workspace import Workspace

# Locations selected on the map are inlined into the query plan, so their number is capped.
MAX_SELECTED_LOCATIONS = 10_000

# Aggregation grains required by the sheets, mapped to their grouping columns.
GRAINS = {
    "day": ("order_date",),
    "place": LOCATION_COLUMNS,
    "category": (CATEGORY,),
    "score": ("review_score",),
    "any_score": (),
}
_DIMENSIONS = [column for columns in GRAINS.values() for column in columns]


def live_dashboard_refresh(
    spark: SparkSession,
    source: Source,
    fresh: bool = False,
    places: LocationFilter = ALL_LOCATIONS,
) -> DataFrame:
    """Run ingestion, update all eight sheets on each batch, and return their final metrics.

    The batch's rows, running totals and sheets are committed atomically, so they stay consistent
    after a crash. If the filters have changed, or another job has modified the serving table, the
    sheets are first recomputed from that table. The serving table itself is never filtered.
    """
    return _LiveSheets(Workspace(spark, source), Views.only(places)).follow_ingest(
        fresh
    )


def live_dashboard_views(
    spark: SparkSession,
    source: Source,
    settings: Mapping[str, LocationFilter] = PRESETS,
) -> DataFrame:
    """Like `live_dashboard_refresh`, with one view per named `setting` and per map selection.

    The `view_<sheet>` tables hold the rows of all views, labelled by `setting` and `selection_id`.
    To add a view, restart the job with it; the view is backfilled from the rows already stored.
    """
    workspace = Workspace(spark, source)
    filters = {(name, None): places for name, places in settings.items()}
    filters |= {
        ("map", selection_id): places
        for selection_id, places in _load_map_selections(workspace.shop).items()
    }
    views = Views(filters, {"setting": "string", "selection_id": "bigint"})
    return _LiveSheets(workspace, views).follow_ingest()


def serve_dashboard_controls(spark: SparkSession, source: Source) -> DataFrame:
    """Run ingestion, then publish filter lists, tooltips and map metrics from the serving table.

    The controls cover every row, regardless of which job wrote it. Each is a table in the
    `controls` table set; the result is the union of all four, labelled by the `control` column.
    """
    workspace = Workspace(spark, source)
    return publish_controls(workspace, ingest(workspace).read(SERVING_TABLE))


class _LiveSheets:
    """Incrementally maintains the given views' sheets from running totals and counted IDs."""

    def __init__(self, workspace: Workspace, views: Views) -> None:
        self._workspace = workspace
        self._views = views
        self._keys = [*views.labels, "grain", *_DIMENSIONS]
        self._totals, self._counted, self._filters = (
            sheets.table_name(name, views) for name in (TOTALS, COUNTED_IDS, "filters")
        )

    def follow_ingest(self, fresh: bool = False) -> DataFrame:
        job = StreamJob(self._workspace, SERVING_SET)
        stored = job.tables.snapshot()
        if SERVING_TABLE in stored and not fresh:
            if (
                self._is_behind(stored)
                or stored.read(self._filters).first()[0] != self._described
            ):
                job.store_without_batch(
                    lambda b: self._recount(b, b.stored.read(SERVING_TABLE))
                )
            else:
                job.tables.expose(stored, sheets.table_names(self._views))
        stored = ingest(self._workspace, fresh, companion=self._update)
        return sheets.read_sheet_metrics(stored, self._views)

    @property
    def _described(self) -> str:
        return self._views.describe()

    def _is_behind(self, stored: Snapshot) -> bool:
        return stored.changed_in(self._totals) < stored.changed_in(SERVING_TABLE)

    def _update(self, batch: MicroBatch, arrival: Arrival) -> Writes:
        rows = batch.cache(arrival.rows)
        if arrival.replaces_rows or self._is_behind(batch.stored):
            return self._recount(batch, arrival.whole_table(batch.stored))
        return self._add(batch, rows)

    def _recount(self, batch: MicroBatch, serving_df: DataFrame) -> Writes:
        stale_tables = {self._totals, self._counted}
        filters = batch.workspace.spark.range(1, numPartitions=1)
        filters = filters.select(F.lit(self._described).alias("views"))
        writes = self._add(
            replace(batch, stored=batch.stored.without(stale_tables)), serving_df
        )
        return writes | Writes(replace={self._filters: filters}, drop=stale_tables)

    def _add(self, batch: MicroBatch, rows: DataFrame) -> Writes:
        expanded = _expand_by_grain(sales_from_serving(self._views.keep(rows)))
        sums = expanded.groupBy(*self._keys).agg(
            measures.order_rows(),
            measures.revenue(),
            *measures.score_partial_aggs(),
            *measures.delivery_partial_aggs(),
        )
        is_place_grain = F.col("grain") == "place"
        id_columns = {
            "orders": F.when(~is_place_grain, F.col("order_id")),
            "customers": F.when(is_place_grain, F.col("customer_id")),
            "sellers": F.when(is_place_grain, F.col("seller_id")),
        }
        counts, id_writes = count_new_ids(
            batch, expanded, self._keys, id_columns, self._counted
        )
        totals = add_to_totals(batch, self._keys, sums, counts, table=self._totals)
        totals = batch.cache(totals.fillna(0, list(id_columns)))
        return id_writes | Writes(
            replace={self._totals: totals, **_build_sheets(totals, self._views)}
        )


def _load_map_selections(shop: Shop) -> dict[int, LocationFilter]:
    selections = shop.map_selections.distinct().take(MAX_SELECTED_LOCATIONS + 1)
    if len(selections) > MAX_SELECTED_LOCATIONS:
        raise ValueError(
            f"live views can follow at most {MAX_SELECTED_LOCATIONS} picked places"
        )
    points_by_id = defaultdict(set)
    for selection_id, city, state in selections:
        points_by_id[selection_id].add((city, state))
    return {
        selection_id: LocationFilter(points=points)
        for selection_id, points in points_by_id.items()
    }


def _expand_by_grain(sales: DataFrame) -> DataFrame:
    """Explode each row into one row per grain, setting that grain's unused dimensions to null."""
    grain = F.col("grain")
    exploded = sales.withColumn("grain", F.explode(F.lit(list(GRAINS))))
    dimensions = {
        column: F.when(grain == name, F.col(column))
        for name, columns in GRAINS.items()
        for column in columns
    }
    applies_to_grain = F.col("review_score").isNotNull() | ~grain.isin(
        "score", "any_score"
    )
    return exploded.filter(applies_to_grain).withColumns(dimensions)


def _build_sheets(totals: DataFrame, views: Views) -> dict[str, DataFrame]:
    metrics = totals.withColumn(
        "avg_review_score", F.try_divide("score_sum", "scored_rows")
    )

    def at_grain(*grains: str) -> DataFrame:
        return metrics.filter(F.col("grain").isin(*grains))

    scores = at_grain("score", "any_score")
    return sheets.build_from_totals(
        views, at_grain("day"), at_grain("place"), at_grain("category"), scores
    )
