"""Vectorized access to the bytes, code points and words of a block of texts, avoiding per-element Python objects."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers
from xxhash import xxh3_64_intdigest

from manchete.llm.arrays import lengths_to_offsets, segment_sums

NUM_CODE_POINTS = 0x110000
SURROGATES = range(0xD800, 0xE000)

_FOLD_ASCII = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. This is the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of pieces, delimited by `offsets`, into one binary value."""
    data, piece_offsets = to_byte_buffer(pieces)
    return from_bytes(data, piece_offsets[offsets])


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert each text to Python bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset into them."""
    utf32_bytes = str(to_byte_buffer(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def character_class_mask(char_class: str) -> np.ndarray:
    r"""Return a mask of the code points that match the regex character class `[char_class]`, e.g. `\p{L}`.

    Matching uses the `tokenizers` library, because its Unicode version differs from both Python's and the JVM's.
    """
    all_chars = (
        np.delete(np.arange(NUM_CODE_POINTS, dtype="<u4"), SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    matching_chars = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
        all_chars
    )
    mask = np.zeros(NUM_CODE_POINTS, bool)
    mask[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = True
    return mask


class Words(NamedTuple):
    """Dictionary-encoded words of a block of texts: the distinct words, each word's index, and per-text offsets."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def total(self, values_by_id: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one value per distinct word."""
        return segment_sums(values_by_id[self.ids], self.offsets)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxh3_64_intdigest, to_byte_strings(self.distinct)),
            np.uint64,
            len(self.distinct),
        )

    def without_empty(self) -> "Words":
        """Return the words with empty strings removed."""
        is_non_empty = pc.binary_length(self.distinct).to_numpy() > 0
        if is_non_empty.all():
            return self
        keep_mask = is_non_empty[self.ids]
        new_ids = np.cumsum(is_non_empty) - 1
        return Words(
            self.distinct.filter(is_non_empty),
            new_ids[self.ids[keep_mask]],
            lengths_to_offsets(segment_sums(keep_mask, self.offsets)),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, without normalization."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
    ).without_empty()


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation. Normalization may leave duplicates in `distinct`.

    ASCII punctuation and no-break spaces also act as delimiters. Within a word, only letters, marks and digits are kept.
    """
    data, offsets = to_byte_buffer(texts)
    folded = (
        data.tobytes()
        .translate(_FOLD_ASCII)
        .replace("\N{NO-BREAK SPACE}".encode(), b"  ")
    )
    words = split_words(from_bytes(folded, offsets).view(pa.large_string()))
    needs_cleaning = pc.invert(pc.ascii_is_alnum(words.distinct))
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct.filter(needs_cleaning)), r"[^\pL\pM\pN]+", ""
    )
    return words._replace(
        distinct=pc.replace_with_mask(words.distinct, needs_cleaning, cleaned)
    ).without_empty()
