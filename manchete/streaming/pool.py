"""Incrementally update the candidate pool from anonymous read events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions.parsing import parse_timestamp
from manchete.operators.relational import broadcast_if_small, count_by, skew_join
from manchete.reading.pool import POPULAR_READS, is_recent
from manchete.reading.readers import ANONYMOUS, has_user_type
from manchete.session import run_concurrently
from manchete.sources.incremental import AppendTable, TotalsTable
from manchete.sources.scratch import stage
from manchete.streaming.job import StreamJob


class LiveCandidatePool(StreamJob):
    """Maintains the pool of `recent` or `popular` pages. Reads are counted for all pages, as any may qualify later."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        catalogue: DataFrame,
        popular: int = POPULAR_READS,
    ):
        super().__init__(spark, base_dir)
        self._issued = broadcast_if_small(
            catalogue.select("page", parse_timestamp(F.col("issued")).alias("issued"))
        )
        self._popular = popular
        self.counts = TotalsTable(
            spark,
            f"{base_dir}/counts",
            "page string, issued timestamp, read_count bigint",
            ["page", "issued"],
        )
        self.most_clicked = AppendTable(
            spark,
            f"{base_dir}/most_clicked",
            "event_id bigint, page string, number_of_clicks int",
        )
        self.pool = AppendTable(
            spark,
            f"{base_dir}/pool",
            "page string, recent boolean, popular boolean, read_count bigint",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(has_user_type(ANONYMOUS)).select(
            "event_id", "page", "number_of_clicks"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        reads = stage(skew_join(batch_df, self._issued, "page"), "catalogued-reads")
        candidate_reads = (
            reads.drop("issued")
            .dropna()
            .unionByName(self.most_clicked.read(before=version))
        )
        top_reads = candidate_reads.orderBy(
            F.desc("number_of_clicks"), "event_id"
        ).limit(self._popular)
        run_concurrently(
            self.spark,
            lambda: self.counts.add(
                count_by(reads, ["page", "issued"], "read_count"), version
            ),
            lambda: self.most_clicked.replace(top_reads, version),
        )
        pages = self.counts.read()
        popular_pages = (
            self.most_clicked.read()
            .select("page", F.lit(True).alias("popular"))
            .distinct()
        )
        flagged_pages = (
            pages.withColumn("recent", is_recent(pages))
            .join(popular_pages, "page", "left")
            .fillna(False)
        )
        self.pool.replace(flagged_pages.filter("recent OR popular"), version)

    def result(self) -> DataFrame:
        return self.pool.read()
