"""Pipeline from raw documents to training token IDs: `spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also contains the
`labels` and `benchmark` tables. Every stage except the last preserves the input columns. Null and empty texts pass
all filters, but are near duplicates of each other, so only one is kept. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.llm import byte_pairs
from manchete.llm.decontamination import remove_contaminated_docs
from manchete.llm.documents import hidden_name
from manchete.llm.jobs import MULTILINGUAL_RANKS
from manchete.llm.near_duplicates import remove_near_duplicates
from manchete.llm.pretokens import resolve_vocabulary_path
from manchete.llm.repeats import remove_repeated_spans
from manchete.llm.tasks import sanitized_text
from manchete.llm.toxicity import ToxicityModel
from manchete.session import build_session
from manchete.sources.scratch import RollingStage
from manchete.sources.tables import read_table, repartition_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop documents with P(toxic) > 0.5."""
    model = ToxicityModel.fit(
        repartition_if_small(read_table(spark, sf_dir, "documents")),
        read_table(spark, sf_dir, "labels"),
    )
    return model.without_toxic(repartition_if_small(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, linking 3-word shingle fingerprints within Hamming distance 2."""
    return remove_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that repeat at least 100 bytes of earlier text, drop emptied documents, and recompute `n_chars`."""
    deduplicated = remove_repeated_spans(repartition_if_small(docs), length=100)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated_docs(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `n_tokens`, packed `token_ids`, and a `round_trip` flag that is true if the IDs decode back to the text."""
    temp_col = hidden_name("decoded")
    docs = repartition_if_small(docs).withColumnRenamed("decoded", temp_col)
    encoded = byte_pairs.encode(
        docs, resolve_vocabulary_path(MULTILINGUAL_RANKS), decode_again=True
    )
    validated = encoded.withColumn(
        "round_trip", F.col("decoded") == sanitized_text().cast("binary")
    )
    return validated.drop("decoded").withColumnRenamed(temp_col, "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingStage("corpus")
    for _, stage_fn in STAGES:
        docs = checkpoint.advance(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(out_dir)
