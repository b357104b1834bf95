"""Byte-level byte-pair encoding (BPE) and decoding using a file of merge ranks.

Each pre-token is a linked list of tokens. Merge candidates are queued in one bucket per rank, and a hierarchical bitmap
finds the lowest non-empty bucket in three steps regardless of queue size, which scales to very long pre-tokens. Stale
entries, whose pair changed after being queued, are skipped. Each batch of pre-tokens shares a queue. No shuffle occurs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.arrays import lengths_to_offsets, slice_by_size
from manchete.llm.pretokens import GenerationalCache, PreTokenizer, read_ranks
from manchete.llm.tasks import Columns, broadcast_model, with_measures
from manchete.llm.texts import (
    to_byte_strings,
    to_byte_buffer,
    concat_pieces,
    from_bytes,
)

ID_TYPE = np.dtype("<u4")

_QUEUE_BATCH_BYTES = 1 << 13
# Sentinel token IDs marking the end of a pre-token and a token that was merged into its predecessor.
_END, _ABSORBED = -1, -2


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class RankQueue:
    """A bucket priority queue of positions by rank. Leaf bits mark buckets, branch bits leaves, root bits branches."""

    def __init__(self, max_rank: int):
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((max_rank >> 6) + 1)
        self._branches = [0] * ((max_rank >> 12) + 1)
        self._root = self._lowest = 0

    def push(self, rank: int, pos: int) -> None:
        """Enqueue a position. Callers must not push to a partially drained bucket."""
        if rank in self._buckets:
            self._buckets[rank].append(pos)
            return
        self._buckets[rank] = [pos]
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)
        self._lowest = min(self._lowest, rank)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the smallest `(rank, position)` until the queue is empty, including entries pushed during iteration."""
        partially_drained: set[int] = set()
        while self._root:
            branch = _lowest_set_bit(self._root)
            leaf = branch << 6 | _lowest_set_bit(self._branches[branch])
            rank = self._lowest = leaf << 6 | _lowest_set_bit(self._leaves[leaf])
            positions = self._buckets[rank]
            if rank not in partially_drained:
                positions.sort(reverse=True)
            while positions and self._lowest == rank:
                yield rank, positions.pop()
            if positions:
                partially_drained.add(rank)
                continue
            partially_drained.discard(rank)
            del self._buckets[rank]
            self._leaves[leaf] ^= 1 << (rank & 63)
            if not self._leaves[leaf]:
                self._branches[branch] ^= 1 << (leaf & 63)
                if not self._branches[branch]:
                    self._root ^= 1 << branch


class RankMerger:
    """Applies BPE merges to adjacent tokens, lowest rank first and leftmost on ties. Ranks are also token IDs."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._highest = max(ranks.values())
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], object)
        self._of_pair = np.array(
            [ranks.get(bytes(pair)) for pair in np.ndindex(256, 256)], object
        ).reshape(256, 256)

    def encode(self, pretokens: list[bytes]) -> Iterator[bytes]:
        """Yield the packed token IDs of each pre-token. Pre-tokens already in the vocabulary are not split."""
        merged = self._packed(
            [pretoken for pretoken in pretokens if pretoken not in self._ranks]
        )
        for rank in map(self._ranks.get, pretokens):
            yield (
                next(merged)
                if rank is None
                else rank.to_bytes(ID_TYPE.itemsize, "little")
            )

    def _packed(self, pretokens: list[bytes]) -> Iterator[bytes]:
        for batch_slice in slice_by_size(list(map(len, pretokens)), _QUEUE_BATCH_BYTES):
            tokens = np.array(self._merge(pretokens[batch_slice]))
            offsets = (
                np.append(0, np.cumsum(tokens >= 0)[tokens == _END]) * ID_TYPE.itemsize
            )
            yield from to_byte_strings(
                from_bytes(tokens[tokens >= 0].astype(ID_TYPE), offsets)
            )

    def _merge(self, pretokens: list[bytes]) -> list[int]:
        """Return the ID of the token starting at each byte (or `_ABSORBED`), with `_END` after each pre-token."""
        text = b" ".join([*pretokens, b""])
        ends = lengths_to_offsets([len(pretoken) + 1 for pretoken in pretokens])[1:] - 1
        data = np.frombuffer(text, np.uint8)
        tokens = self._of_byte[data]
        pair_ranks = self._of_pair[data, np.roll(data, -1)]
        tokens[ends], pair_ranks[ends], pair_ranks[ends - 1] = _END, None, None
        tokens = tokens.tolist()
        pair_ranks = pair_ranks.tolist()
        positions = list(range(-1, len(text) + 1))
        prev_pos, next_pos = positions[:-2], positions[2:]

        queue = RankQueue(self._highest)
        get_rank, push = self._ranks.get, queue.push
        for pos, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, pos)
        # New pairs are always longer than the token just merged, so they never go into the bucket being drained.
        for rank, pos in queue.drain():
            if pair_ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            tokens[pos], tokens[removed_pos], pair_ranks[removed_pos] = (
                rank,
                _ABSORBED,
                None,
            )
            next_pos[pos], prev_pos[right] = right, pos
            pair_ranks[left] = rank = (
                None if tokens[left] == _END else get_rank(text[left:right])
            )
            if rank is not None:
                push(rank, left)
            pair_ranks[pos] = rank = (
                None if tokens[right] == _END else get_rank(text[pos : next_pos[right]])
            )
            if rank is not None:
                push(rank, pos)
        return tokens


class Codec:
    """Encodes and decodes batches of text using a `.tiktoken` vocabulary file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._splitter = PreTokenizer()
        self._ids = GenerationalCache(RankMerger(ranks).encode)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        pretokens = self._splitter.split(texts)
        ids = pa.array(self._ids.for_each(pretokens.distinct), pa.large_binary())
        return concat_pieces(ids.take(pretokens.ids), pretokens.offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to bytes."""
        data, offsets = to_byte_buffer(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("Token ids must take four bytes each")
        ids = data.view(ID_TYPE)
        if (ids >= len(self._tokens)).any() or (
            tokens := self._tokens.take(ids)
        ).null_count:
            raise ValueError("Some token id is not in the vocabulary")
        return concat_pieces(tokens, offsets // ID_TYPE.itemsize)


def encode(docs: DataFrame, ranks_path: str, decode_again: bool = False) -> DataFrame:
    """Add `n_tokens` and `token_ids`: `tiktoken`-compatible IDs packed as little-endian unsigned 32-bit integers.

    No special tokens are used, and null or empty text produces no IDs. If `decode_again` is set, the same pass also
    decodes the IDs back to bytes as `decoded`. All rows and other columns are preserved.
    """
    codec = broadcast_model(docs.sparkSession, Codec(ranks_path))

    def encode_batch(texts: pa.Array) -> Columns:
        packed_ids = codec.value.encode(texts)
        columns = {
            "n_tokens": pc.binary_length(packed_ids).to_numpy() // ID_TYPE.itemsize,
            "token_ids": packed_ids,
        }
        return (
            {**columns, "decoded": codec.value.decode(packed_ids)}
            if decode_again
            else columns
        )

    schema = "n_tokens long, token_ids binary"
    return with_measures(
        docs, encode_batch, f"{schema}, decoded binary" if decode_again else schema
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null is treated as empty, and unknown IDs raise an error."""
    codec = broadcast_model(encoded.sparkSession, Codec(ranks_path))
    packed_ids = F.coalesce(F.col("token_ids"), F.lit(b""))
    return with_measures(
        encoded,
        lambda ids: {"decoded": codec.value.decode(ids)},
        "decoded binary",
        inputs=[packed_ids],
    )
