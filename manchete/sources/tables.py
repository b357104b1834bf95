"""Parquet table I/O for a data folder. Table `name` is stored as the file or folder `name.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from manchete.sources import files, schemas

# Rule tables with up to this many rows are inlined as literals in the query plan. Larger ones are joined.
MOST_CONSTANTS = 1000

_SOURCES_FILE = "_sources"
_MIN_TASK_BYTES = 512 << 10
_SCAN_SPLIT_BYTES = 128 << 20


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in the folder."""
    return f"{folder}/{name}.parquet"


def fingerprint_tables(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the path, size and modification time of every file in these tables, listed recursively."""
    file_listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    # Summing as decimals avoids overflow and is independent of file order.
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38)"))
    return str(file_listing.agg(digest).first()[0])


def write_source_fingerprint(
    spark: SparkSession, folder: str, name: str, fingerprint: str
) -> None:
    """Save a newly written table's source fingerprint, computed by `fingerprint_tables` before the sources were read."""
    files.create(
        spark, f"{table_path(folder, name)}/{_SOURCES_FILE}", fingerprint.encode()
    )


def is_up_to_date(
    spark: SparkSession, folder: str, name: str, source_paths: Sequence[str]
) -> bool:
    """Check whether the table's saved source fingerprint matches the current files at `source_paths`."""
    fingerprint_files = files.find(spark, table_path(folder, name), _SOURCES_FILE)
    return any(
        files.read_first_bytes(spark, entry.path, entry.size).decode()
        == fingerprint_tables(spark, source_paths)
        for entry in fingerprint_files
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    columns = {**schemas.TABLES, **schemas.DERIVED_TABLES}.get(name)
    if columns is None:
        return spark.read.parquet(table_path(folder, name))
    return (
        spark.read.schema(schemas.to_ddl(columns))
        .parquet(table_path(folder, name))
        .select(*columns)
    )


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows if there are few enough to inline as literals in a query plan; otherwise return None."""
    rows = df.take(MOST_CONSTANTS + 1)
    return rows if len(rows) <= MOST_CONSTANTS else None


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int = 2000
) -> DataStreamReader:
    """Create a stream reader for both existing and newly arriving files."""
    # With the default maxFileAge, Spark ignores late files dated more than a week before the newest one.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 2000
) -> DataFrame:
    """Read a table as a file stream."""
    reader = create_stream_reader(
        spark, schemas.to_ddl(schemas.TABLES[name]), files_per_batch
    )
    # A file stream requires a folder or a glob. The braces make the path a glob, so it can also match a single file.
    return reader.parquet(table_path(files.escape_glob(folder), f"{{{name}}}"))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table, overwriting any existing one with that name, and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def repartition_if_small(df: DataFrame, gain: int = 1) -> DataFrame:
    """Repartition an input of a few small files to use idle cores for expensive parsing.

    The input is returned unchanged if its own splits already saturate the cluster. Because a shuffle writes a copy to
    disk, repartitioning is also skipped unless it increases the task count by more than a factor of `gain`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = files.count_input_files(df)
    if num_files >= num_cores:
        return df
    size_bytes = files.input_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > gain * max(num_files, size_bytes // _SCAN_SPLIT_BYTES)
        else df
    )
