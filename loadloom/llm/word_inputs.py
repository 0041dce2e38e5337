"""Tokenize texts into words, character n-grams and sliding windows for the recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.batches import to_binary_array, flatten_binary

# Character n-gram lengths in bytes. Words are padded with a space on each side to mark boundaries.
GRAM_LENGTHS = (4, 6, 8)
GRAM_BITS = 20
WINDOW_WORDS = 48
WINDOW_STRIDE = 40

# Non-alphanumeric ASCII characters are word separators.
_SEPARATOR_TO_SPACE_TABLE = np.array(
    [c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as a flat token array. Each distinct word is processed once."""

    # The word ID of each token, and each text's start offset followed by the total token count.
    tokens: np.ndarray
    text_starts: np.ndarray
    # A 64-bit hash of each word.
    hashes: np.ndarray
    # One row of hash buckets per n-gram length, and each word's start column.
    grams: np.ndarray
    gram_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase and tokenize texts, which must not be null."""
        data, offsets = flatten_binary(pc.utf8_lower(texts))
        normalised = to_binary_array(_SEPARATOR_TO_SPACE_TABLE[data], offsets).view(
            pa.large_string()
        )
        token_lists = pc.ascii_split_whitespace(normalised)
        encoded = token_lists.flatten().dictionary_encode()
        space = pa.scalar(" ", pa.large_string())
        empty = pa.scalar("", pa.large_string())
        padded_words = pc.binary_join_element_wise(
            space, encoded.dictionary, space, empty
        )
        word_bytes, starts = flatten_binary(padded_words)

        # Read eight bytes at every position, masking out any past the end of the word.
        padded_bytes = np.concatenate([word_bytes, np.zeros(8, np.uint8)])
        lookahead = np.ndarray(len(word_bytes), "<u8", padded_bytes, strides=(1,))
        remaining_bytes = np.repeat(starts[1:], np.diff(starts)) - np.arange(
            len(word_bytes)
        )
        masks = np.array(
            [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
        )
        lookahead = lookahead & masks[np.minimum(remaining_bytes, 8)]
        gram_hashes = [
            (lookahead & masks[length]) * _HASH_MULTIPLIER for length in GRAM_LENGTHS
        ]
        grams = np.stack(
            [(row >> np.uint64(64 - GRAM_BITS)).astype(np.int32) for row in gram_hashes]
        )
        mixed = (
            gram_hashes[-1] ^ (gram_hashes[-1] >> np.uint64(29))
        ) * _HASH_MULTIPLIER
        word_hashes = np.add.reduceat(mixed, starts[:-1])
        return cls(
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
            word_hashes,
            grams,
            starts,
        )

    def gram_means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-n-gram ``values`` for each word."""
        sums = np.add.reduceat(
            values.astype(np.float32, copy=False), self.gram_starts[:-1]
        )
        return sums / np.diff(self.gram_starts).astype(np.float32)

    def texts_with_word(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency among the texts selected by ``text_mask``."""
        text_ids = np.repeat(np.arange(len(text_mask)), np.diff(self.text_starts))
        pairs = pc.unique(
            pa.array((text_ids << 32 | self.tokens)[text_mask[text_ids]])
        ).to_numpy()
        return np.bincount(pairs & 0xFFFFFFFF, minlength=len(self.hashes))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping windows covering all tokens, and each text's first window index.

        A window is a row of word IDs, padded with -1. Every text has at least one window.
        """
        overflow_tokens = np.maximum(np.diff(self.text_starts) - WINDOW_WORDS, 0)
        window_counts = 1 + (overflow_tokens + WINDOW_STRIDE - 1) // WINDOW_STRIDE
        window_offsets = np.cumsum(window_counts) - window_counts
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        token_offsets = (
            np.arange(len(text_ids)) - window_offsets[text_ids]
        ) * WINDOW_STRIDE
        positions = (self.text_starts[text_ids] + token_offsets)[:, None] + np.arange(
            WINDOW_WORDS
        )
        in_bounds = positions < self.text_starts[text_ids + 1][:, None]
        return (
            np.where(in_bounds, self.tokens.take(positions, mode="clip"), -1),
            window_offsets,
        )
