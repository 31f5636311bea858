"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Replaced files are archived in this subfolder of their folder. Readers skip it; it is never purged.
SUPERSEDED = "_superseded"

_MAX_PARALLEL_CALLS = 8


class Folder:
    """A folder on the cluster's shared storage. Method arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_class(self.location).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._path(name))

    def modified(self, name: str) -> int:
        """Return the last modification time in epoch milliseconds."""
        if not self.exists(name):
            raise FileNotFoundError(self / name)
        return self._fs.getFileStatus(self._path(name)).getModificationTime()

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(subfolder))
        ]

    def count(self, subfolder: str) -> int:
        """Count the entries in a subfolder without fetching their names."""
        return (
            len(self._fs.listStatus(self._path(subfolder)))
            if self.exists(subfolder)
            else 0
        )

    def make(self, subfolder: str) -> None:
        """Create a subfolder and its parents."""
        self._fs.mkdirs(self._path(subfolder))

    def claim(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        if not self._fs.createNewFile(self._path(name)):
            raise FileExistsError(self / name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(self / target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {self / source} to {self / target}")

    def partition_files(self, subfolder: str) -> dict[str, str]:
        """Map partition values to data files for a Spark table with one file per partition."""
        partitions = [name for name in self.names(subfolder) if "=" in name]

        def find_data_file(partition: str) -> str:
            location = f"{subfolder}/{partition}"
            (name,) = [
                name for name in self.names(location) if name.startswith("part-")
            ]
            return f"{location}/{name}"

        files = parallel_map(find_data_file, partitions)
        return {name.partition("=")[2]: file for name, file in zip(partitions, files)}

    def _path(self, name: str):
        return self._path_class(self / name)


def parallel_map(func: Callable[..., T], *iterables: Iterable) -> list[T]:
    """Like ``map``, but use a thread pool so that file system calls run concurrently."""
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(func, *iterables))
