"""Folder operations on any Spark-accessible file system, and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parcelproof.session import is_local_mode

# Path of the current thread's innermost ``scratch_scope``.
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """Hadoop FileSystem wrapper for listing a folder and reading and writing small text files."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(self.location).getFileSystem(hadoop_conf)

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder; empty if it is missing."""
        path = self._path(f"{self.location}/{subfolder}")
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self.location, name))

    def file_stamp(self, name: str) -> str | None:
        """Return a file's fingerprint (path, size and modification time), or None for a folder."""
        status = self._files.getFileStatus(self._path(self.location, name))
        if status.isDirectory():
            return None
        return f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"

    def size(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(
            self._path(self.location, name)
        ).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent folders as needed. The target must not exist."""
        target = self._path(self.location, new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(
            self._path(self.location, name), target
        ):
            raise FileExistsError(
                f"{self.location}/{new_name} was written by another job"
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self.location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(self.location, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def new_scratch(self, purpose: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._path(self.location, f"parcelproof-{purpose}-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def passing_scratch(self, purpose: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        scratch_path = self.new_scratch(purpose)
        try:
            yield scratch_path
        finally:
            self._files.delete(self._path(scratch_path), True)
            self._files.cancelDeleteOnExit(self._path(scratch_path))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for this application's intermediate data, accessible to all executors."""
    return _get_checkpoint_folder(spark).new_scratch(purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage so it can be reused without recomputation.

    The copy survives executor loss, truncates the lineage, and gives the planner an accurate size.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "rows"), rows.sparkSession
    )


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running jobs do not accumulate files.

    Pass ``reader`` to load the copy in another session, e.g. outside a stream's restricted session.
    """
    with _get_checkpoint_folder(rows.sparkSession).passing_scratch(
        "rows"
    ) as scratch_path:
        yield _materialize_to_parquet(rows, scratch_path, reader or rows.sparkSession)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that this thread created within the ``with`` block.

    Save any results elsewhere first: DataFrames created in the block must not be read after it.
    """
    with _get_checkpoint_folder(spark).passing_scratch("scope") as scratch_path:
        token = _SCOPE.set(scratch_path)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def _get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only on a single machine may that be unset."""
    if scope_path := _SCOPE.get():
        return Folder(spark, scope_path)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, f"file:{tempfile.gettempdir()}")


def _materialize_to_parquet(
    rows: DataFrame, path: str, reader: SparkSession
) -> DataFrame:
    rows.write.parquet(f"{path}/data")
    return reader.read.schema(rows.schema).parquet(f"{path}/data")
