"""Token counting for byte-level byte-pair encoding (BPE), without materializing token IDs.

Each pre-token starts as a linked list of bytes, with its adjacent pairs in a heap. The lowest-ranked pair is merged
until none is left, and the token count is the number of bytes minus the number of merges. No shuffle is required.
"""

import json
import re
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from manchete.llm.arrays import segment_sums
from manchete.llm.pretokens import GenerationalCache, PreTokenizer
from manchete.llm.tasks import Columns, broadcast_model, with_measures

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible bytes to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


class HeapMerger:
    """Applies a ranked list of BPE merges to one pre-token at a time."""

    def __init__(self, merges: list[list[str]]):
        symbol_ids = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        self._results = [
            symbol_ids.setdefault(left + right, len(symbol_ids))
            for left, right in merges
        ]
        self._ranks = {
            (symbol_ids[left], symbol_ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }

    def count(self, pretoken: bytes) -> int:
        """Return the number of tokens in a pre-token. On ties, the leftmost pair is merged first."""
        get_rank = self._ranks.get
        count = len(pretoken)
        # One trailing sentinel node terminates both ends of the list, since it is also at index -1.
        symbols = [*pretoken, None]
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 2))
        pair_ranks = [*map(get_rank, zip(symbols, symbols[1:])), None]
        heap = [
            rank << _POSITION_BITS | pos
            for pos, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> _POSITION_BITS, entry & _POSITION_MASK
            if pair_ranks[pos] != rank:
                continue
            count -= 1
            symbols[pos] = self._results[rank]
            removed_pos = next_pos[pos]
            pair_ranks[removed_pos] = None
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                pair_ranks[left] = rank = get_rank(
                    (symbols[left], symbols[next_pos[left]]) if left >= 0 else None
                )
                if rank is not None:
                    heappush(heap, rank << _POSITION_BITS | left)
        return count


class TokenCounter:
    """Counts the tokens in blocks of texts using a `tokenizers` JSON file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level byte-pair vocabulary")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = "|".join(map(re.escape, special_tokens))
        self._splitter = PreTokenizer()
        self._counts = GenerationalCache(partial(map, HeapMerger(merges).count))

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens = self._splitter.split(texts)
        return pretokens.total(
            np.array(self._counts.for_each(pretokens.distinct), np.int64)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._special:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._special)
        offsets = segments.offsets.to_numpy()
        return (
            segment_sums(self._count_ordinary(segments.flatten()), offsets)
            + np.diff(offsets)
            - 1
        )


def with_token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each text, matching the `tokenizers` library's counts for this vocabulary.

    No BOS or EOS token is added, and a special token inside a text counts as one token. Both counts are 0 for null or
    empty texts. All rows and other columns are preserved. The file is read once on the driver and broadcast.
    """
    counter = broadcast_model(docs.sparkSession, TokenCounter(vocabulary_path))

    def compute_counts(texts: pa.Array) -> Columns:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": counter.value.count(texts),
        }

    return with_measures(docs, compute_counts, "n_bytes long, n_tokens long")
