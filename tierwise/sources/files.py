"""Directory listings, metadata files, scratch storage and a commit log built on the Hadoop FileSystem API."""

import json
import uuid
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tierwise.runtime import make_scratch_path


class Folder:
    """A directory on HDFS, an object store or, in tests, the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._locate()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file by writing to a temporary path and renaming it."""
        fs, temp_path = (self / f"_{uuid.uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._locate()[1]):
            raise OSError(f"Could not write {self.path}/{name}")


class ScratchSpace:
    """Intermediate tables in the shared directory, deleted by ``free`` or when the ``with`` block exits.

    It generates its own directory paths and never deletes any others.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark, self._purpose = spark, prefix
        self._folders: list[Folder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: Any) -> None:
        self.free()

    def store(self, rows: DataFrame, **options: Any) -> DataFrame:
        """Write ``rows`` as Parquet with the given writer ``options`` and return a DataFrame over the written files."""
        self._folders.append(
            folder := Folder(self._spark, make_scratch_path(self._spark, self._purpose))
        )
        rows.write.parquet(folder.path, **options)
        return self._spark.read.schema(rows.schema).parquet(folder.path)

    def replace(self, rows: DataFrame, **options: Any) -> DataFrame:
        """Store ``rows``, then delete the earlier tables. The write comes first because ``rows`` may depend on them."""
        stored_df = self.store(rows, **options)
        self.free(keep=1)
        return stored_df

    def free(self, keep: int = 0) -> None:
        """Delete all but the ``keep`` most recent tables."""
        while len(self._folders) > keep:
            fs, path = self._folders.pop(0)._locate()
            fs.delete(path, True)


@dataclass(frozen=True)
class CommittedBatch:
    """The directory and commit metadata of a committed write."""

    folder: Folder
    notes: dict[str, Any]


class CommitLog:
    """An append-only commit log that makes batch writes atomic.

    Each batch is written to a new subdirectory and becomes visible only once a commit file references it.
    Readers therefore never see partial output from a failed job, and no file is ever overwritten or
    deleted. Concurrent appends are safe, but a replace must be the only active writer.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._commits = folder / "_commits"
        self._known: dict[str, CommittedBatch] = {}

    def new_folder(self) -> Folder:
        return self._folder / f"_batch=b{uuid.uuid4().hex}"

    def commit(
        self, folder: Folder, notes: dict[str, Any], replace: bool = False
    ) -> None:
        """Commit a written directory, either appending to the current batches or replacing them."""
        version = (
            max((int(name.split("-")[0]) for name in self._commits.names()), default=0)
            + 1
        )
        name = f"{version:010d}-{uuid.uuid4().hex}.{'replace' if replace else 'append'}"
        self._commits.write_json(
            name, {"folder": folder.path.rsplit("/", 1)[1], "notes": notes}
        )

    def current(self) -> list[CommittedBatch]:
        """Return the batches from the latest replace commit onward, oldest first."""
        names = self._commits.names()
        start = max(
            (index for index, name in enumerate(names) if name.endswith(".replace")),
            default=0,
        )
        return [self._batch(name) for name in names[start:]]

    def _batch(self, name: str) -> CommittedBatch:
        if name not in self._known:
            commit = self._commits.read_json(name)
            self._known[name] = CommittedBatch(
                self._folder / commit["folder"], commit["notes"]
            )
        return self._known[name]
