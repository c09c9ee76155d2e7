"""File utilities built on the Hadoop FileSystem API, so they work on any shared file system."""

import json
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from orderloom.session import is_local


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of the paths matching a glob."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a path or glob, or 0 if nothing matches."""
    fs, hadoop_path = _resolve(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def list_file_stats(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Return the size and modification time of each entry at or directly under the path."""
    fs, hadoop_path = _resolve(spark, path)
    matches = (
        fs.globStatus(pattern) or []
        for pattern in (hadoop_path, hadoop_path.suffix("/*"))
    )
    return [
        (stat.getLen(), stat.getModificationTime())
        for stats in matches
        for stat in stats
    ]


class ManagedFolder:
    """A uniquely named folder under `parent`.

    All deletes in the library go through this class, so the library can only delete data that
    it created during the same run.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = prefix + unique_name()
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """An empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = ManagedFolder(spark, checkpoint_dir, "orderloom-")
    folder.remove_on_exit()
    return folder


class Journal:
    """An append-only log of numbered JSON files. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._system, self._folder = _resolve(spark, folder)
        self._known: int | None = None

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest (version, entry), or (0, None) if the journal is empty.

        The folder is listed only once, so streams do not slow down as entries accumulate.
        """
        version = self._last_listed() if self._known is None else self._known
        while self._system.exists(self._note(version + 1)):
            version += 1
        self._known = version
        if not version:
            return 0, None
        with closing(self._system.open(self._note(version))) as stream:
            return version, json.loads(stream.readAllBytes())

    def add(self, version: int, entry: dict) -> None:
        """Commit `entry` as `version`; fail if another writer already committed that version."""
        tmp_path = self._folder.suffix(f"/{unique_name()}.draft")
        dest_path = self._note(version)
        with closing(self._system.create(tmp_path, False)) as stream:
            stream.write(json.dumps(entry).encode())
        if self._system.exists(dest_path) or not self._system.rename(
            tmp_path, dest_path
        ):
            raise FileExistsError(f"another job has written {dest_path}")

    def decide_once(self, entry_factory: Callable[[], dict]) -> dict:
        """Return the persisted entry, creating it only on the first call, even across restarts."""
        _, entry = self.latest()
        if entry is None:
            self.add(1, entry := entry_factory())
        return entry

    def _note(self, version: int) -> JavaObject:
        return self._folder.suffix(f"/{version:012d}.json")

    def _last_listed(self) -> int:
        files = self._system.globStatus(self._folder.suffix("/*.json"))
        return (
            int(files[len(files) - 1].getPath().getName().removesuffix(".json"))
            if files
            else 0
        )
