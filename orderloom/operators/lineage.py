"""Materialize and cache intermediate results to avoid recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from orderloom.files import ManagedFolder, create_scratch_folder


def materialize(
    rows: DataFrame, folder: ManagedFolder | None = None, **options: str
) -> DataFrame:
    """Write the DataFrame to the shared checkpoint folder and read it back.

    The copy survives executor loss. Unlike with `checkpoint()`, Spark also gets accurate size
    statistics and can prune columns. `options` are passed to the Parquet writer.
    """
    path = f"{(folder or create_scratch_folder(rows.sparkSession)).path}/rows"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Materializes each iteration of a loop and deletes the previous iteration's checkpoint."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        materialized_df = materialize(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame in a `with` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
