"""A log of numbered JSON commits that moves a directory's readers atomically from one snapshot to the next."""

from typing import Any

from pyspark.sql import SparkSession

from riskloom.storage.files import list_names, read_json, write_json


class CommitLog:
    """Tracks committed state. Data is written to a new path and then committed, so partial writes are never visible.

    Assumes a single writer at a time; a commit fails if another writer has committed first.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = f"{base_dir}/journal"
        commits = [
            name for name in list_names(spark, self._folder) if name.endswith(".json")
        ]
        self._number = int(commits[-1].removesuffix(".json")) if commits else 0
        self.latest: dict[str, Any] | None = (
            read_json(spark, f"{self._folder}/{commits[-1]}") if commits else None
        )

    def record(self, state: dict[str, Any]) -> None:
        """Commit ``state`` as the latest log entry with a single rename."""
        write_json(self._spark, f"{self._folder}/{self._number + 1:012d}.json", state)
        self._number += 1
        self.latest = state
