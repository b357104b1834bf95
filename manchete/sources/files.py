"""Utilities for file listings and small metadata files on any file system that Spark can access."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class FileEntry(NamedTuple):
    """A file or folder returned by `find`."""

    path: str
    size: int
    is_folder: bool


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _map_java_methods(
    spark: SparkSession, java_array, *methods: str
) -> Iterator[list[str]]:
    """Yield each method's results for all elements of a Java array as strings, in one Py4J transfer per method."""
    class_names = (
        "collections4.IteratorUtils",
        "collections4.TransformerUtils",
        "lang3.StringUtils",
    )
    iterator_utils, transformer_utils, string_utils = (
        getattr(spark._jvm, f"org.apache.commons.{name}") for name in class_names
    )
    for invoker in map(transformer_utils.invokerTransformer, methods):
        yield string_utils.join(
            iterator_utils.transformedIterator(
                iterator_utils.getIterator(java_array), invoker
            ),
            "\0",
        ).split("\0")


def find(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """List the entries under the folder that match a glob pattern, sorted by path."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    statuses = file_system.globStatus(hadoop_path)
    metadata = (
        zip(*_map_java_methods(spark, statuses, "getPath", "getLen", "isDirectory"))
        if statuses
        else []
    )
    return sorted(
        FileEntry(path, int(size), is_folder == "true")
        for path, size, is_folder in metadata
    )


def list_paths_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the folder's immediate child paths in descending order, fetching them lazily from the JVM."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/*")
    for status in reversed(file_system.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. Avoids `DataFrame.inputFiles`, which fetches names from the JVM one by one."""
    return len(df._jdf.inputFiles())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files. Intended for inputs with few files."""
    resolved_paths = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return sum(
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    )


def read_first_bytes(spark: SparkSession, path: str, limit: int) -> bytes:
    """Read up to `limit` bytes from the start of a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so that readers never see a partial write."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(".pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")
