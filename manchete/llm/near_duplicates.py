"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are split into words on ASCII whitespace, with A to Z lowercased. A shingle is `shingle_words` consecutive words
joined by spaces, or all words of a shorter text. A fingerprint bit is 1 if it is set in the XXH64 hash of more than
half the shingles, counting repeats. A null text or one without words has fingerprint 0 and is matched like any other.
Fingerprints are deduplicated before the search, so a group of exact duplicates costs no more than a single document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from manchete.llm.documents import (
    DOC_KEY,
    document_sort_order,
    select_key_and_text,
    join_and_deduplicate,
)
from manchete.llm.hamming import FINGERPRINT_BITS, find_edges_within_radius
from manchete.llm.tasks import Columns, with_measures
from manchete.llm.texts import to_byte_strings
from manchete.operators.components import connected_components
from manchete.operators.relational import skew_join
from manchete.sources.scratch import stage

_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with each text's SimHash as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in to_byte_strings(texts)
        )
        return {"fingerprint": np.frombuffer(packed, np.int64)}

    return with_measures(docs, compute_fingerprints, "fingerprint long")


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, `fingerprint` and `group`, the minimum fingerprint in its connected component."""
    fingerprints_df = stage(
        with_fingerprints(select_key_and_text(docs), shingle_words).drop("text"),
        "fingerprints",
    )
    distinct_df = stage(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots_df = connected_components(
        find_edges_within_radius(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return skew_join(fingerprints_df, roots_df, "fingerprint", "left").withColumn(
        "group", F.coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Duplicate rows are preserved. Rows
    with a null ID are matched like any other, and a component with only null IDs has a null `component_id`.
    """
    grouped_df = _group_by_fingerprint(docs, shingle_words, max_distance)
    components_df = grouped_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(grouped_df, components_df, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the smallest ID with nulls last."""
    first_key = F.min_by(F.struct(*DOC_KEY), F.struct(*document_sort_order())).alias(
        "first"
    )
    return join_and_deduplicate(
        docs,
        _group_by_fingerprint(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(first_key)
        .select("first.*"),
    )
