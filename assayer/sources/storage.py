"""Shared storage helpers for work directories and small files on any Hadoop file system.

The package never overwrites a path and only deletes the scratch directories created here.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTERS = "\\{}[]*?"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: the session's ``spark.checkpoint.dir``.

    A local session without that setting is given a temporary folder. On a cluster that would
    scatter data over the machines' own disks, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="assayer-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/assayer/{app_id}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named work directory and delete it on exit."""
    path = new_work_folder(spark, "scratch")
    fs, to_path = _get_file_system(spark, path)
    fs.mkdirs(to_path(path))
    try:
        yield path
    finally:
        fs.delete(to_path(path), True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return "".join(f"\\{c}" if c in _GLOB_CHARACTERS else c for c in path)


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._files, self._to_path = _get_file_system(spark, self.path)

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._to_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching a glob pattern relative to the directory."""
        statuses = self._files.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or []]

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename files in the directory, replacing ``old_suffix`` with ``new_suffix``."""
        for path in self.glob(f"*{old_suffix}"):
            target = path.removesuffix(old_suffix) + new_suffix
            if not self._files.rename(self._to_path(path), self._to_path(target)):
                raise OSError(f"could not rename {path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._files.create(self._to_path(f"{self.path}/{name}"), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._to_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def _get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` for a path, along with the Hadoop ``Path`` class."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return (
        to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        to_path,
    )
