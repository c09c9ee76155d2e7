"""Warehouse maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from orderloom import files
from orderloom.config import Source
from orderloom.workspace import Workspace


def list_unused_folders(spark: SparkSession, source: Source) -> DataFrame:
    """List warehouse folders that are no longer referenced by any table, with their sizes.

    Reruns and failed writes leave orphaned folders. Jobs never delete another run's output because
    it may still have active readers, so cleanup is manual. Folders from in-progress loads are also
    listed, so run this only when no job is writing.
    """
    workspace = Workspace(spark, source)
    unused_folders = [
        (path, files.get_size_bytes(spark, path))
        for name in files.glob_names(spark, f"{workspace.warehouse}/*")
        for path in workspace.tables(name).snapshot().unused_folders()
    ]
    return spark.createDataFrame(unused_folders, "path string, bytes bigint")
