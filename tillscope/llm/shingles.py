"""Extract word shingles (n-grams) from a batch of texts.

Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. Each text maps to the set of its distinct
``width``-word sequences. A shorter text has a single shingle of all its words, and one with no words has an empty set.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    segment_sums,
    utf8_bytes,
)


class Sets(NamedTuple):
    """Sorted integer sets, stored as a flat array of members with offsets."""

    members: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Sets":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Sets(
            self.members[concat_ranges(self.offsets[rows], sizes)],
            lengths_to_offsets(sizes),
        )


def hashed_shingles(texts: pa.Array, width: int) -> Sets:
    """Return each text's shingles as unsigned 64-bit hashes that are stable across tasks."""
    data, starts, ends, word_counts = _tokenize(texts)
    padded, shingle_starts, shingle_counts = _build_shingle_windows(
        _hash_words(data, starts, ends), word_counts, width
    )
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for offset in range(1, width):
        rolling_hashes *= np.uint64(0x9FB21C651E98DF25)
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    return _deduplicate_members(
        splitmix64(rolling_hashes[shingle_starts]), shingle_counts
    )


def numbered_shingles(texts: pa.Array, width: int) -> Sets:
    """Return each text's shingles as dictionary-encoded IDs, collision-free but only comparable within this call."""
    data, starts, ends, word_counts = _tokenize(texts)
    boundaries = np.append(np.column_stack((starts, ends)), len(data))
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words_and_separators = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    )
    word_ids = (
        _dictionary_encode(
            words_and_separators.take(np.arange(0, len(words_and_separators), 2))
        )
        + 1
    )
    padded, shingle_starts, shingle_counts = _build_shingle_windows(
        word_ids, word_counts, width
    )
    shingle_ids = padded[shingle_starts]
    for offset in range(1, width):
        shingle_ids = _dictionary_encode(
            pa.array(
                shingle_ids * (len(word_ids) + 1) + padded[shingle_starts + offset]
            )
        )
    return _deduplicate_members(shingle_ids, shingle_counts)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, each word's start and end offsets, and the word count per text."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts), lead=b" ")
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(in_word, append=False)) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return data, starts, ends, np.diff(np.searchsorted(starts, offsets))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks, mixing in each chunk's distance from the end of the word."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(
        chunk_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return splitmix64(
            (uint64_view[chunk_starts] << excess_bits)
            + remaining_bytes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    chunk_starts = np.repeat(starts[long_words], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_words] += segment_sums(
        hash_chunks(
            chunk_starts, np.repeat(ends[long_words], extra_chunks) - chunk_starts
        ),
        lengths_to_offsets(extra_chunks),
    )
    return hashes


def _build_shingle_windows(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words zero-padded between texts, each shingle's start index, and the shingle count per text."""
    text_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(text_offsets[-1] + width, words.dtype)
    padded[concat_ranges(text_offsets[:-1], word_counts)] = words
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return padded, concat_ranges(text_offsets[:-1], shingle_counts), shingle_counts


def _deduplicate_members(members: np.ndarray, sizes: np.ndarray) -> Sets:
    offsets = lengths_to_offsets(sizes)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        members[start:stop].sort()
    keep_mask = np.ones(len(members), bool)
    keep_mask[1:] = members[1:] != members[:-1]
    keep_mask[offsets[:-1][sizes > 0]] = True
    return Sets(
        members[keep_mask],
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
    )
