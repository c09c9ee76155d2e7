"""Runtime support for corpus operators: shipping code to executors and checkpointing results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom import files
from orderloom.operators.lineage import materialize
from orderloom.session import changed_settings, configure

# Target Arrow batch size for Python workers. Their memory usage is a small multiple of this.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Without this, Spark retains shuffle files until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Parquet readers load thousands of rows per batch but never cross a row group boundary, so small
# row groups bound memory usage when rows are very large.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_PACKAGE = Path(__file__).parents[1]
_prepared_applications: set[str] = set()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this package's Python code to the executors."""
    configure(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    app_id = spark.sparkContext.applicationId
    # If the package is not a directory, it is in an archive that `spark-submit` already shipped.
    if app_id not in _prepared_applications and _PACKAGE.is_dir():
        archive = f"{files.create_scratch_folder(spark).path}/{_PACKAGE.name}-{files.unique_name()}.zip"
        files.write_new_file(spark, archive, _zip_package())
        spark.sparkContext.addPyFile(files.qualify_path(spark, archive))
        _prepared_applications.add(app_id)
    return spark


def store(
    rows: DataFrame, folder: files.ManagedFolder | None = None, **options: str
) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and clean up its shuffle files."""
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, folder, compression="zstd", **options)


@contextmanager
def passing_store() -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of `store` whose checkpoints are deleted when the context exits."""
    with ExitStack() as cleanup:

        def store_temp(rows: DataFrame, **options: str) -> DataFrame:
            folder = files.create_scratch_folder(rows.sparkSession)
            cleanup.callback(folder.remove)
            return store(rows, folder, **options)

        yield store_temp


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    return buffer.getvalue()
