"""Exact substring deduplication across the corpus, using suffix arrays over a prefix-free parse.

1. Parse all texts and count their triggers. Text around a unique trigger cannot be a duplicate.
2. Shuffle the remaining phrases, each with its trailing bytes, to the bucket of their closing trigger. Duplicates
   within one block of texts are resolved locally.
3. Within each bucket, derive the corpus suffix order from the suffix arrays of the dictionary and the parse. Equal
   substrings are then adjacent, and all but the earliest are duplicates.
4. Frequent triggers are salted across many buckets. The earliest substrings from each of those buckets are
   deduplicated in a second pass, by 128-bit digest.

Texts longer than a block are parsed in overlapping chunks, so no step has to hold all their phrases in memory.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from manchete.llm.arrays import (
    factorize,
    hash_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from manchete.llm.documents import (
    DOC_KEY,
    hidden_name,
    document_sort_order,
    select_key_and_text,
    join_and_deduplicate,
    left_join_by_key,
)
from manchete.llm.prefix_free import PrefixFreeParser, Triggers
from manchete.llm.tasks import (
    Columns,
    map_batches,
    map_blocks,
    setting,
    rebatch_by_bucket,
    sanitized_text,
    with_measures,
)
from manchete.llm.texts import to_byte_strings, to_byte_buffer, from_bytes
from manchete.sources.scratch import RollingStage

# Approximate maximum phrases per bucket. Exceeded when a trigger's count is above the square of this value.
PHRASES_PER_BUCKET = 2048

_PHRASES_PER_BATCH = 1 << 15
_BLOCK_BYTES = 2 << 20
# Makes Spark delete a step's shuffle files once its result is materialized, rather than at the next garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _take_keys(rows: pa.RecordBatch, places: np.ndarray) -> Columns:
    return {name: rows[name].take(places) for name in DOC_KEY}


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Return a mask that marks the first occurrence of each value."""
    return run_start_mask(
        np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    )


def _map_chunks(
    texts: DataFrame,
    func: Callable[[PrefixFreeParser, pa.RecordBatch, int], Iterator[Columns]],
    parser: PrefixFreeParser,
    schema: str,
) -> DataFrame:
    """Apply `func` to each block, or to each chunk of an oversized text, passing the chunk's byte offset as `origin`.

    Chunks overlap by `parser.length - 1` bytes, so every substring of `parser.length` bytes is in exactly one chunk.
    """

    def process_block(block: pa.RecordBatch) -> Iterator[Columns]:
        data, _ = to_byte_buffer(block["text"])
        if len(data) <= _BLOCK_BYTES:
            yield from func(parser, block, 0)
            return
        for origin in range(0, len(data), _BLOCK_BYTES):
            chunk = data[origin : origin + _BLOCK_BYTES + parser.length - 1]
            text = from_bytes(chunk, lengths_to_offsets([len(chunk)]))
            yield from func(
                parser, block.drop_columns("text").append_column("text", text), origin
            )

    return map_blocks(texts, process_block, schema, _BLOCK_BYTES)


def _count_triggers(
    parser: PrefixFreeParser, block: pa.RecordBatch, _origin: int
) -> Iterator[Columns]:
    hashes, counts = np.unique(
        parser.triggers(*to_byte_buffer(block["text"])).hashes, return_counts=True
    )
    yield {"trigger": hashes, "times": counts}


def _find_first_occurrences(
    parser: PrefixFreeParser, block: pa.RecordBatch, origin: int
) -> Iterator[Columns]:
    data, offsets = to_byte_buffer(block["text"])
    triggers = parser.triggers(data, offsets)
    is_first = _is_first_occurrence(
        pa.array(triggers.texts << 32 | factorize(triggers.hashes)[1])
    )
    positions, text_idx, hashes = (field[is_first] for field in triggers)
    yield {
        **_take_keys(block, text_idx),
        "trigger": hashes,
        "place": origin + positions - offsets[text_idx],
    }


def _get_bucket_counts(
    triggers: Triggers, offsets: np.ndarray, markers: pa.Array, origin: int
) -> np.ndarray:
    """Return each trigger's bucket count, or 0 if unique. `markers` has repeated triggers' first positions per chunk."""
    positions, bucket_counts = (
        field.to_numpy() for field in markers.flatten().flatten()
    )
    positions = (
        positions
        - origin
        + offsets[
            parent_indices(lengths_to_offsets(markers.value_lengths().to_numpy()))
        ]
    )
    in_chunk = (positions >= 0) & (positions <= triggers.places.max(initial=-1))
    unique_hashes, codes = factorize(triggers.hashes)
    buckets_per_hash = np.zeros(len(unique_hashes), np.uint64)
    buckets_per_hash[codes[np.searchsorted(triggers.places, positions[in_chunk])]] = (
        bucket_counts[in_chunk]
    )
    return buckets_per_hash[codes]


def _extract_candidate_phrases(
    parser: PrefixFreeParser, block: pa.RecordBatch, origin: int
) -> Iterator[Columns]:
    """Yield candidate phrases with their `context`. Runs of local duplicates become spans with a `stop` instead."""
    block = block.sort_by([(name, "ascending") for name in DOC_KEY])
    data, offsets = to_byte_buffer(block["text"])
    triggers = parser.triggers(data, offsets)
    bucket_counts = _get_bucket_counts(triggers, offsets, block["marks"], origin)
    buffer_starts, counts = parser.string_starts(triggers, offsets, bucket_counts == 0)
    candidates = np.flatnonzero(counts)
    for batch_idx in np.split(
        candidates, range(_PHRASES_PER_BATCH, len(candidates), _PHRASES_PER_BATCH)
    ):
        text_idx = triggers.texts[batch_idx]
        sizes = counts[batch_idx] + parser.length - 1
        starts = origin + buffer_starts[batch_idx] - offsets[text_idx]
        salts = hash_uint64(
            (block["salt"].to_numpy()[text_idx] + starts).view(np.uint64)
        )
        contexts = from_bytes(
            data[concat_ranges(buffer_starts[batch_idx], sizes)],
            lengths_to_offsets(sizes),
        )
        is_new = _is_first_occurrence(contexts)

        dup_idx = np.flatnonzero(~is_new)
        is_run_start = run_start_mask(
            buffer_starts[batch_idx[dup_idx]]
            - lengths_to_offsets(counts[batch_idx[dup_idx]])[:-1]
        )
        first = dup_idx[is_run_start]
        last = dup_idx[np.roll(is_run_start, -1)]
        spans = {"start": starts[first], "stop": starts[last] + sizes[last]}
        yield {
            **_take_keys(block, text_idx[first]),
            "bucket": salts[first].view(np.int64),
            **spans,
        }

        new_idx = batch_idx[is_new]
        yield {
            **_take_keys(block, text_idx[is_new]),
            "bucket": triggers.hashes[new_idx]
            + (salts[is_new] % bucket_counts[new_idx]).view(np.int64),
            "is_split": bucket_counts[new_idx] > 1,
            "start": starts[is_new],
            "lead": triggers.places[new_idx] - buffer_starts[new_idx],
            "context": contexts.filter(is_new),
        }


def _mark_earliest_strings(
    parser: PrefixFreeParser, phrases: pa.RecordBatch, counts: np.ndarray
) -> np.ndarray:
    """Return a mask that marks the earliest occurrence of each substring. `phrases` must be in corpus order."""
    order, is_group_start = parser.suffix_order(
        phrases["context"], phrases["lead"].to_numpy()
    )
    is_earliest = np.zeros(counts.sum(), bool)
    is_earliest[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = True
    return is_earliest


def _find_repeated_spans(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield duplicate spans, plus a span with a `digest` for each substring that needs a cross-bucket check."""
    for rows in rebatch_by_bucket(batches):
        resolved = rows.filter(rows["stop"].is_valid())
        yield {name: resolved[name] for name in (*DOC_KEY, "start", "stop")}

        phrases = rows.filter(rows["stop"].is_null()).sort_by(
            [(name, "ascending") for name in (*DOC_KEY, "start")]
        )
        starts = phrases["start"].to_numpy()
        is_split = phrases["is_split"].to_numpy(zero_copy_only=False)
        data, offsets = to_byte_buffer(phrases["context"])
        counts = np.diff(offsets) - parser.length + 1

        # Every substring of a duplicate context is a duplicate, and a trigger's only context has no duplicates.
        is_new = _is_first_occurrence(phrases["context"])
        _, bucket_idx, context_counts = np.unique(
            phrases["bucket"].to_numpy()[is_new],
            return_inverse=True,
            return_counts=True,
        )
        candidates = np.flatnonzero(is_new)[
            (context_counts[bucket_idx] > 1) | is_split[is_new]
        ]
        is_earliest = _mark_earliest_strings(
            parser, phrases.take(candidates), counts[candidates]
        )
        phrase_idx, shifts = np.repeat(candidates, counts[candidates]), concat_ranges(
            np.zeros_like(candidates), counts[candidates]
        )

        # The substrings of a phrase overlap, so its duplicates form a single span.
        first = np.where(is_new, counts, 0)
        last = np.where(is_new, -1, counts - 1)
        np.minimum.at(first, phrase_idx[~is_earliest], shifts[~is_earliest])
        np.maximum.at(last, phrase_idx[~is_earliest], shifts[~is_earliest])
        dup_idx = np.flatnonzero(first <= last)
        spans = {
            "start": (starts + first)[dup_idx],
            "stop": (starts + last)[dup_idx] + parser.length,
        }
        yield {**_take_keys(phrases, dup_idx), **spans}

        is_unresolved = is_earliest & is_split[phrase_idx]
        phrase_idx, shifts, raw_bytes = (
            phrase_idx[is_unresolved],
            shifts[is_unresolved],
            data.tobytes(),
        )
        digests = [
            xxh3_128_digest(raw_bytes[pos : pos + parser.length])
            for pos in (offsets[phrase_idx] + shifts).tolist()
        ]
        spans = {
            "start": starts[phrase_idx] + shifts,
            "stop": starts[phrase_idx] + shifts + parser.length,
        }
        yield {**_take_keys(phrases, phrase_idx), **spans, "digest": digests}


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("is_apart").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_stop)
        .withColumn("run", run_id)
        .groupBy(*DOC_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("repeated_spans"))
    )


def repeated_spans(
    docs: DataFrame, length: int = 100, bucket_phrases: int = PHRASES_PER_BUCKET
) -> DataFrame:
    """Return the key and `repeated_spans` of each document that has repeated spans. See `with_repeats`."""
    parser = PrefixFreeParser(length)
    texts = select_key_and_text(docs)
    checkpoint = RollingStage("repeats")
    key_schema = "doc_id long, version long"
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        trigger_counts = _map_chunks(
            texts.select("text"), _count_triggers, parser, "trigger long, times long"
        )
        trigger_counts = trigger_counts.groupBy("trigger").agg(
            F.sum("times").alias("times")
        )
        bucket_count = (
            F.ceil(F.least(F.col("times") / bucket_phrases, F.sqrt("times")))
            .cast("int")
            .alias("buckets")
        )
        repeated_triggers = checkpoint.advance(
            trigger_counts.filter("times > 1").select("trigger", bucket_count)
        )

        occurrences = _map_chunks(
            texts,
            _find_first_occurrences,
            parser,
            f"{key_schema}, trigger long, place int",
        )
        markers = F.collect_set(F.struct("place", "buckets")).alias("marks")
        candidate_docs = checkpoint.advance(
            occurrences.join(repeated_triggers, "trigger")
            .groupBy(*DOC_KEY)
            .agg(markers)
        )

        candidate_docs = join_and_deduplicate(texts, candidate_docs).withColumn(
            "salt", F.xxhash64(*DOC_KEY)
        )
        schema = f"{key_schema}, bucket long, is_split boolean, start int, stop int, lead int, context binary"
        phrases = _map_chunks(
            candidate_docs, _extract_candidate_phrases, parser, schema
        ).repartition("bucket")
        schema = f"{key_schema}, start int, stop int, digest binary"
        spans = checkpoint.advance(
            map_batches(
                phrases.sortWithinPartitions("bucket"),
                partial(_find_repeated_spans, parser),
                schema,
            )
        )

        row_number = F.row_number().over(
            Window.partitionBy("digest").orderBy(*document_sort_order(), "start")
        )
        duplicates = (
            spans.filter(F.col("digest").isNotNull())
            .withColumn("turn", row_number)
            .filter("turn > 1")
            .drop("turn")
        )
        return checkpoint.advance(
            _merge_spans(spans.filter(F.col("digest").isNull()).union(duplicates))
        )


def _cut(whole_characters: bool, texts: pa.Array, spans: pa.Array) -> Columns:
    kept_bytes = to_byte_strings(texts)
    bounds = np.column_stack([field.to_numpy() for field in spans.flatten().flatten()])
    offsets = lengths_to_offsets(spans.value_lengths().to_numpy())
    for row in np.flatnonzero(np.diff(offsets)):
        cut_points = [
            0,
            *bounds[offsets[row] : offsets[row + 1]].ravel().tolist(),
            None,
        ]
        segments = [
            kept_bytes[row][start:stop]
            for start, stop in zip(cut_points[::2], cut_points[1::2])
        ]
        kept_bytes[row] = b"".join(
            segment.decode(errors="ignore").encode() if whole_characters else segment
            for segment in segments
        )
    return {"n_bytes": pc.binary_length(texts), "kept": kept_bytes}


def _with_spans(
    docs: DataFrame, output_col: str, length: int, bucket_phrases: int
) -> DataFrame:
    spans = repeated_spans(docs, length, bucket_phrases).withColumnRenamed(
        "repeated_spans", output_col
    )
    return left_join_by_key(docs, spans).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def with_repeats(
    docs: DataFrame, length: int = 100, bucket_phrases: int = PHRASES_PER_BUCKET
) -> DataFrame:
    """Add `repeated_spans`, `n_bytes` and `kept` (the bytes outside the spans) for each text.

    Each span is a maximal range [`start`, `stop`) of UTF-8 bytes covered by substrings of `length` bytes that also
    start earlier, in a previous document or in the same one. Occurrences may overlap, never cross document boundaries,
    and are detected on the original input. Null text is treated as empty. Rows with the same id and text count as one
    document and get the same result, and null ids sort last. All rows and other columns are preserved.
    """
    docs_with_spans = _with_spans(docs, "repeated_spans", length, bucket_phrases)
    inputs = [sanitized_text(), "repeated_spans"]
    return with_measures(
        docs_with_spans,
        partial(_cut, False),
        "n_bytes long, kept binary",
        inputs=inputs,
    )


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated spans from `text`, along with any multi-byte character split by a span boundary.

    Documents that become empty are dropped. Documents without repeats, including null or empty ones, are unchanged.
    """
    spans_col = hidden_name("spans")
    kept_col = hidden_name("kept")
    docs_with_spans = _with_spans(docs, spans_col, length, PHRASES_PER_BUCKET)

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        return {kept_col: _cut(True, texts, spans)["kept"]}

    has_no_repeats = F.size(spans_col) == 0
    return (
        with_measures(
            docs_with_spans,
            remove_spans,
            f"{kept_col} binary",
            inputs=[sanitized_text(), spans_col],
        )
        .filter(has_no_repeats | (F.length(kept_col) > 0))
        .withColumn(
            "text",
            F.when(has_no_repeats, F.col("text")).otherwise(
                F.col(kept_col).cast("string")
            ),
        )
        .drop(spans_col, kept_col)
    )
