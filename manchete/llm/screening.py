"""Prune the shards of a large benchmark that a document cannot match, with no false negatives.

A matching passage can miss only a bounded part of an item's weight. The item's signature is its highest-weighted
shingles, totalling twice that bound, so a matching passage contains at least half the signature's weight. Each
signature shingle has a `share` of the required weight, and a document is routed only to the shards where its shares
sum to at least 1.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.arrays import window_hashes
from manchete.llm.documents import DOC_KEY
from manchete.llm.tasks import Columns, map_batches, map_blocks, shared_briefly
from manchete.operators.relational import skew_join
from manchete.sources.scratch import stage

# Maximum Bloom filter size in 64-bit cells. A fuller filter lets more shingles into the join but does not affect results.
FILTER_CELLS = 1 << 22
SIGNATURES_SCHEMA = "shard long, width int, shingle long, share double"

_BITS_PER_SHINGLE = 4
_ROUNDING_TOLERANCE = 1e-6


def compute_signature(
    shingles: np.ndarray, weights: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles in an item's signature and their shares of the required weight."""
    order = np.lexsort((shingles, -weights))
    max_missing_weight = (1 - min_similarity) * weights.sum()
    prefix = order[
        : np.searchsorted(weights[order].cumsum(), 2 * max_missing_weight, "right") + 1
    ]
    unique_shingles, codes = np.unique(shingles[prefix], return_inverse=True)
    return unique_shingles, np.bincount(codes, weights[prefix]) / (
        weights[prefix].sum() - max_missing_weight
    )


def _bits(shingles: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bitmask for each shingle."""
    masks = [
        np.uint64(1) << (shingles >> np.uint64(6 * bit) & np.uint64(63))
        for bit in range(_BITS_PER_SHINGLE)
    ]
    return (shingles >> np.uint64(32)).astype(np.int64) % cells, np.bitwise_or.reduce(
        masks
    ).view(np.int64)


def _build_bloom_filter(signatures: DataFrame, cells: int) -> np.ndarray:
    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield dict(
                zip(
                    ("cell", "bits"),
                    _bits(batch["shingle"].to_numpy().view(np.uint64), cells),
                )
            )

    masks_df = map_batches(
        signatures.select("shingle"), compute_masks, "cell int, bits long"
    )
    cell_idx, masks = (
        column.to_numpy()
        for column in masks_df.groupBy("cell").agg(F.bit_or("bits")).toArrow().columns
    )
    bloom_filter = np.zeros(cells, np.int64)
    bloom_filter[cell_idx] = masks
    return bloom_filter


def find_candidate_shards(
    texts: DataFrame,
    signatures: DataFrame,
    tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return the key and candidate `shards` of each document that has any, in one pass over the keyed `texts`.

    `signatures` must be materialized. `tokenize` returns the word hashes and offsets for an array of texts. Only
    shingles that pass a Bloom filter built from the signatures are shuffled.
    """
    count, widths = signatures.agg(F.count("*"), F.collect_set("width")).first()
    with shared_briefly(
        texts.sparkSession,
        _build_bloom_filter(signatures, min(count + 1, FILTER_CELLS)),
    ) as bloom_bc:

        def filter_shingles(block: pa.RecordBatch) -> Iterator[Columns]:
            word_hashes, offsets = tokenize(block["text"])
            for shingles in (window_hashes(word_hashes, width) for width in widths):
                cell_idx, masks = _bits(shingles, len(bloom_bc.value))
                positions = np.flatnonzero(bloom_bc.value[cell_idx] & masks == masks)
                hits = np.stack(
                    [
                        np.searchsorted(offsets, positions, "right") - 1,
                        shingles[positions].view(np.int64),
                    ]
                )
                rows, unique_shingles = np.unique(hits, axis=1)
                yield {
                    **{name: block[name].take(rows) for name in DOC_KEY},
                    "shingle": unique_shingles,
                }

        candidates = map_blocks(
            texts, filter_shingles, "doc_id long, version long, shingle long"
        )
        shares = (
            skew_join(candidates, signatures, "shingle")
            .groupBy(*DOC_KEY, "shard")
            .agg(F.sum("share").alias("share"))
        )
        candidate_shards = shares.filter(F.col("share") >= 1 - _ROUNDING_TOLERANCE)
        return stage(
            candidate_shards.groupBy(*DOC_KEY).agg(
                F.collect_list("shard").alias("shards")
            ),
            "suspects",
        )
