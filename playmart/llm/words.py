"""Vectorized tokenization, word shingles and byte n-grams for batches of texts, without per-token Python objects."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    list_sums,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Byte lookup tables that define word characters. Both include all non-ASCII characters.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# Sentinel byte that never occurs in valid UTF-8.
_BOUNDARY = b"\xff"
_ODD_FACTOR = 0x9E3779B97F4A7C15


class Words:
    """A tokenized batch of texts: word `ids` index into `vocabulary`, and `offsets` mark where each text starts."""

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = True
    ):
        """Tokenize `texts`, lowercasing ASCII letters if `lower` is set."""
        self._data, self._text_offsets = to_byte_buffer(
            pc.ascii_lower(texts) if lower else texts
        )
        in_word = np.frombuffer(self._data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self._text_offsets] = False
        self._starts = np.flatnonzero(in_word > continues_word[:-1])
        self._ends = np.flatnonzero(in_word > continues_word[1:]) + 1

        encoded = to_binary_array(
            self._data[in_word], sizes_to_offsets(self._ends - self._starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary.view(pa.string())
        self.ids = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all `width`-word shingles and their offsets. Shorter non-empty texts yield one."""
        starts = self.offsets[:-1] + width * np.arange(len(self.counts))
        padded = np.zeros(len(self.ids) + width * (len(starts) + 1), np.uint64)
        padded[concat_ranges(starts, self.counts)] = self.hashes()
        shingle_hashes = padded[:-width].copy()
        for shift in range(1, width):
            shingle_hashes *= _ODD_FACTOR
            shingle_hashes += padded[shift : shift - width]
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(
            shingle_hashes[concat_ranges(starts, shingle_counts)]
        ), sizes_to_offsets(shingle_counts)

    def character_spans(
        self, text_indices: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start and end code point offsets of words [`start_word`, `end_word`) in the given texts."""
        continuation_offsets = np.flatnonzero(self._data.view(np.int8) < -64)
        byte_offsets = (
            self._text_offsets[text_indices],
            *self._byte_spans(text_indices, start_word, end_word),
        )
        text_starts, *bounds = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in byte_offsets
        )
        return [bound - text_starts for bound in bounds]

    def excerpts(
        self, text_indices: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
    ) -> pa.Array:
        """Return the substrings spanning words [`start_word`, `end_word`) in the given texts, including separators."""
        starts, ends = self._byte_spans(text_indices, start_word, end_word)
        slices = [
            self._data[start:end].tobytes()
            for start, end in zip(starts, ends, strict=True)
        ]
        return pa.array(slices, pa.binary()).view(pa.string())

    def _byte_spans(
        self, text_indices: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._starts[self.offsets[text_indices] + start_word],
            self._ends[self.offsets[text_indices] + end_word - 1],
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = to_byte_buffer(strings)
    block_counts = (np.diff(offsets) + 7) // 8
    starts = np.repeat(offsets[:-1], block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining = np.repeat(offsets[1:], block_counts) - starts
    excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    return list_sums(
        mix64((_eight_bytes(data)[starts] << excess_bits) ^ mix64(remaining)),
        sizes_to_offsets(block_counts),
    )


def byte_grams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-packed byte n-grams and their offsets: one per byte, plus one for the end of each text.

    The current byte is the most significant, followed by the `width - 1` preceding bytes. ASCII letters are lowercased.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).fill_null(b"")
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(_BOUNDARY * (width - 1), lowercased, _BOUNDARY, b"")
    )
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, width)] = False
    ngrams = (_eight_bytes(data) & (256**width - 1))[within_text]
    return ngrams.view(np.int64), offsets - (width - 1) * np.arange(len(offsets))


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
