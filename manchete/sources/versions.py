"""Versioned outputs that can be replaced safely during concurrent reads.

Each attempt writes to its own folder and commits by adding a small manifest. Readers only see folders
with a manifest, so failed or in-progress writes never affect them. Nothing is overwritten or
deleted; cleanup of old versions is left to the storage's retention policy.
"""

import json
import uuid
from collections.abc import Iterator
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from manchete.session import run_concurrently
from manchete.sources import files
from manchete.sources.tables import table_path

# Version kinds. MERGED compacts the CHANGES version of the same number with earlier ones, and sorts after it.
FULL = "full"
CHANGES = "changes"
MERGED = "merged"

_MANIFEST = "_published.json"
_MANIFEST_BYTES = 16 << 20


class Version:
    """A published version, consisting of tables and a few metadata values (`facts`)."""

    def __init__(self, spark: SparkSession, path: str):
        self.name = path.rsplit("/", 1)[1]
        number, self.kind, _ = self.name.split("-")
        self.number = int(number)
        self.path = path
        self._spark = spark

    @cached_property
    def _manifest(self) -> dict[str, Any]:
        return json.loads(
            files.read_first_bytes(
                self._spark, f"{self.path}/{_MANIFEST}", _MANIFEST_BYTES
            )
        )

    @property
    def facts(self) -> dict[str, Any]:
        """The metadata passed to `Draft.publish`."""
        return self._manifest["facts"]

    def read(self, name: str) -> DataFrame:
        """Read one of the version's tables."""
        schema = StructType.fromJson(self._manifest["tables"][name])
        return (
            self._spark.read.schema(schema)
            .parquet(table_path(self.path, name))
            .select(*schema.names)
        )


class Draft:
    """An in-progress version, invisible to readers until published. Defaults to the next version number."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        number: int | None = None,
        kind: str = FULL,
    ):
        if number is None:
            number = get_next_version_number(spark, folder)
        self._path = f"{folder}/{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        self._spark = spark
        self._schemas: dict[str, Any] = {}

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        path = table_path(self._path, name)
        df.write.partitionBy(*partition_by).parquet(path)
        self._schemas[name] = df.schema.jsonValue()
        return self._spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several independent tables concurrently."""
        return run_concurrently(
            self._spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )

    def publish(self, **facts: Any) -> Version:
        """Atomically publish all of the draft's tables by writing the manifest."""
        manifest = json.dumps({"tables": self._schemas, "facts": facts})
        files.create(self._spark, f"{self._path}/{_MANIFEST}", manifest.encode())
        return Version(self._spark, self._path)


def list_versions_descending(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield published versions, newest first. Manifests are checked lazily, so old versions add little overhead."""
    for path in files.list_paths_descending(spark, folder):
        if files.find(spark, path, _MANIFEST):
            yield Version(spark, path)


def find_version(spark: SparkSession, folder: str, number: int) -> Version | None:
    """Return the published version with the given number, or None if it does not exist."""
    manifests = files.find(spark, folder, f"{number:08d}-*/{_MANIFEST}")
    return Version(spark, manifests[-1].path.rsplit("/", 1)[0]) if manifests else None


def is_published(spark: SparkSession, folder: str, number: int | None = None) -> bool:
    """Check whether the given version, or any version if `number` is None, has been published in the folder."""
    return (
        any(list_versions_descending(spark, folder))
        if number is None
        else find_version(spark, folder, number) is not None
    )


def get_latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest published version in the folder."""
    version = next(list_versions_descending(spark, folder), None)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version


def get_next_version_number(spark: SparkSession, folder: str) -> int:
    """Return the latest published version number plus one, or 1 if nothing has been published."""
    return next(
        (version.number + 1 for version in list_versions_descending(spark, folder)), 1
    )
