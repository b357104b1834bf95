"""Jobs that ingest CSV exports into staged Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.catalogue.keywords import enrich
from manchete.operators.relational import union_all
from manchete.plans.portal import ENRICHED_ARTICLES, Portal
from manchete.reading.readers import listed_readers
from manchete.session import run_concurrently
from manchete.sources import csv_shards, schemas
from manchete.sources.tables import write_table

_RULE_TABLES = ("section_aliases", "section_groups", "stop_words")


def ingest_article_shards(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the catalogue's CSV shards into the `articles` table.

    Each `itens*.csv` is parsed using its own header, preserving quotes and line breaks in bodies. Empty strings
    become null; all other values are unchanged. Any existing table is overwritten.
    """
    return write_table(
        csv_shards.read_article_shards(spark, csv_dir), out_dir, "articles"
    )


def ingest_history_shards(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the reading history CSV shards into the `reader_histories` table.

    Each `treino*.csv` is parsed using its own header. List columns stay packed and are not validated here.
    Any existing table is overwritten.
    """
    return write_table(
        csv_shards.read_history_shards(spark, csv_dir), out_dir, "reader_histories"
    )


def ingest_validation_file(
    spark: SparkSession, csv_dir: str, out_dir: str
) -> DataFrame:
    """Load the validation file into the `validation_readers` table."""
    return write_table(
        csv_shards.read_validation_file(spark, csv_dir), out_dir, "validation_readers"
    )


def ingest_rules(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the `section_aliases`, `section_groups` and `stop_words` tables from CSV files of the same names."""
    row_counts = []
    for name in _RULE_TABLES:
        stored_df = write_table(
            csv_shards.read_table_file(spark, csv_dir, name), out_dir, name
        )
        row_counts.append(
            stored_df.agg(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
        )
    return union_all(row_counts)


def load_validation_readers(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Name the readers whom the models are trained for, straight from `validacao.csv`.

    One row per `user_id` and known `user_type`, with the number of its `listings`. A file without those two
    columns is refused.
    """
    return listed_readers(csv_shards.read_validation_file(spark, csv_dir))


def merge_unlike_shards(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Merge exports and updates with different schemas into the `article_versions` table.

    Every CSV file in the directory is aligned by column name, and missing columns are filled with null.
    """
    merged = csv_shards.read_unlike_shards(
        spark, csv_dir, {"update_id": "bigint", **schemas.ARTICLES}
    )
    return write_table(merged, out_dir, "article_versions")


def prepare_data(
    spark: SparkSession,
    articles_dir: str,
    histories_dir: str,
    rules_dir: str,
    out_dir: str,
) -> DataFrame:
    """Stage a CSV export as the tables `articles`, `reader_histories` and `enriched_articles`.

    Returns `enriched_articles`: every article row with its `section`, `section_group` and `keywords`. `rules_dir`
    holds the tables `section_aliases`, `section_groups` and `stop_words`. A rerun overwrites all three outputs.
    """
    portal = Portal(spark, rules_dir, out_dir)

    def stage_catalogue() -> DataFrame:
        articles = ingest_article_shards(spark, articles_dir, out_dir)
        return portal.derive(
            ENRICHED_ARTICLES,
            lambda: enrich(articles, portal.rules, portal.stop_words),
            articles=out_dir,
        )

    return run_concurrently(
        spark,
        stage_catalogue,
        lambda: ingest_history_shards(spark, histories_dir, out_dir),
    )[0]
