"""Read and write small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_statuses(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` of each glob match under ``folder``, sorted by path."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(hadoop_path) or []


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``folder``."""
    depth = len(pattern.split("/"))
    paths = (
        status.getPath().toString() for status in glob_statuses(spark, folder, pattern)
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def read_note(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, metadata: dict) -> None:
    """Create a JSON file via a temporary file and rename, so readers never see a partial write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(metadata, default=str).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


class Journal:
    """An append-only log of named entries, stored as sequentially numbered JSON files.

    Only ``names`` and a full iteration fetch more than one entry of the directory listing.
    """

    _DIGITS = 9

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _listing(self, name: str = "*") -> Sequence:
        return glob_statuses(
            self._spark, self._folder, f"{'?' * self._DIGITS}-{name}.json"
        )

    def _name(self, status) -> str:
        return status.getPath().getName()[self._DIGITS + 1 :].removesuffix(".json")

    def __len__(self) -> int:
        return len(self._listing())

    def __contains__(self, name: str) -> bool:
        return len(self._listing(name)) > 0

    def names(self) -> list[str]:
        return [self._name(status) for status in self._listing()]

    def newest_first(self, name: str = "*") -> Iterator[tuple[str, dict]]:
        """Yield ``(name, entry)`` pairs, newest first, reading each file lazily."""
        for status in reversed(self._listing(name)):
            yield self._name(status), read_note(
                self._spark, status.getPath().toString()
            )

    def note(self, name: str) -> dict:
        """Return the latest entry for ``name``, or an empty dict if there is none."""
        return next((entry for _, entry in self.newest_first(name)), {})

    def latest(self, key: str, default=None):
        """Return the value of ``key`` from the latest entry that contains it."""
        return self.latest_facts(**{key: default})[key]

    def latest_facts(self, **defaults) -> dict:
        """Return the latest value of each key in ``defaults``, stopping once all are found."""
        values = {}
        for _, entry in self.newest_first():
            values = {key: entry[key] for key in defaults if key in entry} | values
            if len(values) == len(defaults):
                break
        return defaults | values

    def add(self, name: str, **metadata) -> None:
        filename = f"{len(self) + 1:0{self._DIGITS}d}-{name}.json"
        write_note(self._spark, f"{self._folder}/{filename}", metadata)
