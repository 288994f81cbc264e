"""Vectorized word splitting and sliding-window hashing for a block of texts."""

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from paychron.llm.arrays import (
    ArrowColumn,
    from_raw_bytes,
    sizes_to_offsets,
    parent_indices,
    to_raw_bytes,
)


class WordIndex:
    """Index of words split on ASCII whitespace, numbered consecutively across all `texts`."""

    def __init__(self, texts: ArrowColumn):
        self.data, self.byte_offsets = to_raw_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False

        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        encoded = from_raw_bytes(self.data[in_word], lengths).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        self._digests = np.frombuffer(
            b"".join(map(xxh3_128_digest, distinct_words)), "<u8"
        )
        self._codes = encoded.indices.to_numpy()

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word index of every window of `width` words.

        With `keep_short`, a text with at least one but fewer than `width` words yields one window.
        """
        window_counts = np.maximum(
            self.counts - width + 1, keep_short & (self.counts > 0)
        )
        text_indices = parent_indices(window_counts)
        return (
            text_indices,
            np.arange(len(text_indices))
            + (self.offsets - sizes_to_offsets(window_counts))[text_indices],
        )

    def hashes(
        self, window_starts: np.ndarray, width: int, half: int = 0
    ) -> np.ndarray:
        """Return one of the two independent 64-bit halves of each window's hash."""
        word_hashes = self._digests[half::2][self._codes]
        window_hashes = np.zeros(len(word_hashes), np.uint64)
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < width))
        for position in range(min(width, len(word_hashes))):
            terms = word_hashes[position:] * np.uint64(
                xxh3_64_intdigest(b"", 2 * position + half) | 1
            )
            exhausted_starts = self.offsets[
                short_texts[self.counts[short_texts] <= position]
            ]
            terms[exhausted_starts[exhausted_starts < len(terms)]] = 0
            window_hashes[: len(terms)] += terms
        return window_hashes[window_starts]
