"""Dashboard location filters, applied to rows before any aggregation or top-N ranking."""

import json
import operator
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.scalars import is_member
from orderloom.schemas import LOCATION_COLUMNS

FilterValues = Collection[str | None]


@dataclass(frozen=True)
class LocationFilter:
    """A filter on customer cities, states and (city, state) points selected on the map.

    A row must match every list that is set; an unset list matches all rows. `None` inside a list
    matches null values. Strings must match exactly.
    """

    cities: FilterValues | None = None
    states: FilterValues | None = None
    points: Collection[tuple[str | None, str | None]] | None = None

    @property
    def is_set(self) -> bool:
        return self != ALL_LOCATIONS

    def holds_row(self) -> Column:
        filters = zip(LOCATION_COLUMNS, (self.cities, self.states))
        conditions = [
            is_member(column, values)
            for column, values in filters
            if values is not None
        ]
        if self.points is not None:
            points = [F.lit(list(point)).cast("array<string>") for point in self.points]
            conditions.append(F.array(*LOCATION_COLUMNS).isin(*points))
        return reduce(operator.and_, conditions, F.lit(True))

    def keep(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.holds_row()) if self.is_set else rows


@dataclass(frozen=True)
class Views:
    """A set of dashboard views that are served together, each with its own location filter.

    `labels` maps label column names to data types. Each key in `choices` holds a view's labels.
    """

    choices: Mapping[tuple, LocationFilter]
    labels: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def only(cls, location_filter: LocationFilter) -> "Views":
        return cls({(): location_filter})

    def describe(self) -> str:
        """Serialize the filters to a deterministic JSON string."""
        filters = {
            repr(key): vars(location_filter)
            for key, location_filter in self.choices.items()
        }
        return json.dumps(
            filters, sort_keys=True, default=lambda values: sorted(values, key=repr)
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return each row once per matching view, with that view's label columns."""
        if not self.labels:
            return self.choices[()].keep(rows)
        matches = [
            F.when(view.holds_row(), i) for i, view in enumerate(self.choices.values())
        ]
        view_indices = F.array_compact(F.array(*matches).cast("array<int>"))
        return self._labelled(rows.withColumn("_view", F.explode(view_indices)))

    def listed(self, spark: SparkSession) -> DataFrame:
        """Return one row per view with its label columns."""
        return self._labelled(
            spark.range(len(self.choices), numPartitions=1).toDF("_view")
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        for i, (name, data_type) in enumerate(self.labels.items()):
            values = F.lit([key[i] for key in self.choices]).cast(f"array<{data_type}>")
            rows = rows.withColumn(name, F.get(values, F.col("_view").cast("int")))
        return rows.drop("_view")


ALL_LOCATIONS = LocationFilter()

# Predefined filters available in the dashboard.
PRESETS = {
    "states": LocationFilter(states=("XA", None)),
    "cities": LocationFilter(
        states=("XB", "XC"), cities=("ombrelis", "quelvaça", "sevrumbe", None)
    ),
}
