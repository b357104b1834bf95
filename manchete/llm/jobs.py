"""Predefined jobs for a data directory containing the `documents`, `labels`, `benchmark` and `embeddings` tables.

Jobs that train a model hold out a fixed fraction of documents by the CRC-32 of their IDs and flag them as `held_out`,
so the output also shows how the model performs on unseen texts. Documents with a null ID are always held out.
Vocabularies are read from `tokenizer_dir`, which defaults to the directory given by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.llm import byte_pairs, decontamination, fertility
from manchete.llm.hidden_markov import HiddenMarkovModel
from manchete.llm.languages import LanguageIdentifier
from manchete.llm.licenses import scan_licenses
from manchete.llm.near_duplicates import find_near_duplicate_groups
from manchete.llm.periodic_runs import with_periodic_runs
from manchete.llm.pretokens import resolve_vocabulary_path
from manchete.llm.repeats import with_repeats
from manchete.llm.similar_vectors import with_vector_groups
from manchete.llm.spelling import find_spelling_variants, extract_word_occurrences
from manchete.llm.token_counts import with_token_counts
from manchete.llm.toxicity import ToxicityModel
from manchete.sources.tables import read_table, repartition_if_small

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *more)
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    ).alias("held_out")


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an HMM and a unigram baseline, both trained on 90% of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(10, 0)
    return HiddenMarkovModel.fit(docs.filter(~held_out)).score(
        docs.select("*", held_out), keep=["doc_id", "held_out"]
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the `labels` table."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out, "score", "predicted", "log_ratio"
    )


def assess_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Flag documents to keep based on length, repetition and tokenizer fit for two public vocabularies."""
    files = {"pieces": "piece_bpe_32k.model", "bytes": MULTILINGUAL_RANKS}
    vocabularies = {
        name: resolve_vocabulary_path(file, tokenizer_dir)
        for name, file in files.items()
    }
    return fertility.assess_documents(
        _read_documents(spark, data_dir, "lang"), vocabularies
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context window of `limit` tokens."""
    counts_df = with_token_counts(
        _read_documents(spark, data_dir),
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain `benchmark` items, returning one row per document and matched item."""
    return decontamination.find_benchmark_matches(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def find_licenses(
    spark: SparkSession, data_dir: str, table: str = "files"
) -> DataFrame:
    """Detect each file's license and where it is declared, given a table with `doc_id`, `path` and `text` columns."""
    return scan_licenses(repartition_if_small(read_table(spark, data_dir, table)))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the texts and `lang` labels of 75% of the corpus."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _is_held_out(4, 2)
    predictions_df = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    min_cross_entropy = F.when(
        F.col("n_characters") > 0, F.array_min("cross_entropies")
    ).alias("cross_entropy")
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "rejected", min_cross_entropy
    )


def measure_repeats(spark: SparkSession, data_dir: str, length: int = 100) -> DataFrame:
    """Measure each document's spans of at least `length` bytes that duplicate earlier text, and hash the remainder."""
    return with_repeats(_read_documents(spark, data_dir), length).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def verify_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text for external comparison."""
    ranks_path = resolve_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return byte_pairs.encode(
        _read_documents(spark, data_dir), ranks_path, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def collapse_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of a word sequence repeated at least four times, and its text with them collapsed."""
    return with_periodic_runs(_read_documents(spark, data_dir)).drop("text")


def group_similar_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Count the near duplicates of each vector in `embeddings` and flag each group's representative."""
    embeddings = repartition_if_small(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    return with_vector_groups(embeddings, threshold).drop("embedding")


def group_spellings(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Map words of at least `min_length` characters to their likely canonical, much more frequent spelling."""
    return find_spelling_variants(
        extract_word_occurrences(_read_documents(spark, data_dir), min_length),
        min_length,
    )
