"""Ingest reader histories and read events into clean tables, quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.reading import interactions
from manchete.reading.histories import ragged_rows
from manchete.reading.matrices import read_weight
from manchete.session import run_concurrently
from manchete.sources import schemas
from manchete.sources.incremental import AppendTable
from manchete.streaming.job import StreamJob


class InteractionIngestion(StreamJob):
    """Appends the interactions from each incoming shard of reader histories."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        validation: DataFrame,
        categorized_articles: DataFrame,
    ):
        super().__init__(spark, base_dir)
        self._validation = validation
        self._labels = interactions.article_labels(categorized_articles)
        self.interactions = AppendTable(
            spark, f"{base_dir}/interactions", schemas.to_ddl(schemas.INTERACTIONS)
        )
        self.quarantine = AppendTable(
            spark, f"{base_dir}/quarantine", schemas.to_ddl(schemas.READER_HISTORIES)
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        reads = interactions.label_reads(
            interactions.filter_validation_histories(batch_df, self._validation),
            self._labels,
        )
        run_concurrently(
            self.spark,
            lambda: self.interactions.add(reads, version),
            lambda: self.quarantine.add(ragged_rows(batch_df), version),
        )

    def result(self) -> DataFrame:
        return self.interactions.read()


class WeightedReads(StreamJob):
    """Appends each valid read event with its engagement weight, using the time scale of the training data."""

    _REQUIRED = ("user_id", "page", "read_at")

    def __init__(self, spark: SparkSession, base_dir: str, longest_time: float | None):
        super().__init__(spark, base_dir)
        self._longest_time = longest_time
        reads_schema = "event_id bigint, user_id string, page string, read_at timestamp, weight double"
        quarantine_schema = schemas.to_ddl(
            {**schemas.TABLES["read_events"], "reason": "string"}
        )
        self.reads = AppendTable(spark, f"{base_dir}/reads", reads_schema)
        self.quarantine = AppendTable(
            spark, f"{base_dir}/quarantine", quarantine_schema
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        reject_reason = F.coalesce(
            *[F.when(F.isnull(name), f"missing_{name}") for name in self._REQUIRED]
        )
        flagged_reads = batch_df.withColumns(
            {"reason": reject_reason, "weight": read_weight(self._longest_time)}
        )
        run_concurrently(
            self.spark,
            lambda: self.reads.add(flagged_reads.filter(F.isnull("reason")), version),
            lambda: self.quarantine.add(
                flagged_reads.filter(F.isnotnull("reason")), version
            ),
        )

    def result(self) -> DataFrame:
        return self.reads.read()
