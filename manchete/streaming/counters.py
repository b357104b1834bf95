"""Streaming aggregates of read events.

Each micro-batch is aggregated separately and added to the running totals, so a late event updates its own window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions.periods import HOUR, period_start
from manchete.operators.ranking import top_k
from manchete.operators.relational import broadcast_if_small, count_by, skew_join
from manchete.reading.matrices import CELL_KEYS, click_totals, mean_clicks
from manchete.reading.readers import LOGGED, has_user_type
from manchete.sources.incremental import TotalsTable
from manchete.streaming.job import StreamJob


class HourlySectionCounts(StreamJob):
    """Counts reads and clicks per section and UTC hour of event time."""

    def __init__(self, spark: SparkSession, base_dir: str, page_sections: DataFrame):
        super().__init__(spark, base_dir)
        self._page_sections = broadcast_if_small(page_sections)
        schema = "hour_start timestamp, section string, read_count bigint, logged_reads bigint, total_clicks bigint"
        self.hours = TotalsTable(
            spark, f"{base_dir}/hours", schema, ["hour_start", "section"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.dropna(subset=["page", "read_at"]).select(
            "page", "read_at", "user_type", "number_of_clicks"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        hourly_counts = (
            skew_join(batch_df, self._page_sections, "page")
            .groupBy(
                period_start(F.col("read_at"), HOUR).alias("hour_start"), "section"
            )
            .agg(
                F.count("*").alias("read_count"),
                F.count_if(has_user_type(LOGGED)).alias("logged_reads"),
                F.coalesce(F.sum("number_of_clicks"), F.lit(0)).alias("total_clicks"),
            )
        )
        self.hours.add(hourly_counts, version)

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingArticles(StreamJob):
    """Ranks the most-read pages in 24-hour windows that slide every six hours."""

    PERIOD = timedelta(hours=24)
    STEP = timedelta(hours=6)
    PLACES = 5

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = "period_start timestamp, page string, read_count bigint"
        self.counts = TotalsTable(
            spark, f"{base_dir}/counts", schema, ["period_start", "page"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("page", "read_at").dropna()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        step_counts = count_by(
            batch_df,
            [period_start(F.col("read_at"), self.STEP).alias("step"), "page"],
            "reads",
        )
        sliding_window = F.window(
            "step", f"{self.PERIOD // HOUR} hours", f"{self.STEP // HOUR} hours"
        )
        window_counts = step_counts.groupBy(sliding_window, "page").agg(
            F.sum("reads").alias("read_count")
        )
        self.counts.add(
            window_counts.withColumn("period_start", F.col("window.start")), version
        )

    def result(self) -> DataFrame:
        top_pages = top_k(
            self.counts.read(),
            ["period_start"],
            [F.desc("read_count"), "page"],
            self.PLACES,
        )
        return top_pages.select("period_start", "rank", "page", "read_count")


class LiveClickMatrix(StreamJob):
    """Merges read events from logged-in users into the click matrix built from the training interactions."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = "user_id string, page string, read_count bigint, clicks double"
        self.cells = TotalsTable(spark, f"{base_dir}/cells", schema, CELL_KEYS)

    def start_from_export(self, interactions: DataFrame) -> None:
        """Initialize the matrix from the training interactions, unless a previous run already did."""
        self.cells.start(click_totals(interactions))

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(has_user_type(LOGGED)).select(
            *CELL_KEYS, "number_of_clicks"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.cells.add(click_totals(batch_df), version)

    def result(self) -> DataFrame:
        return mean_clicks(self.cells.read())
