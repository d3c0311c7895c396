"""Vectorised word tokenisation and hashing for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from airtraffic.llm.batches import sizes_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd 64-bit multipliers for deriving independent hashes from one hash or combining several into one."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * GOLDEN_GAMMA
        )
        | 1
    )


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of `joined`. Text `i` starts at byte `origins[i]` and word index `bounds[i]`."""

    joined: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def load(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=1)
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word by summing position-dependent hashes of its eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.load(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tail_hashes = mix64(
            self.load(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
            + offsets.view(np.uint64) * MIX_MULTIPLIERS[0]
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes


def split_words(texts: Sequence[bytes], word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
    """Split texts into words: maximal runs of bytes that the lookup table `word_bytes` maps to 1."""
    joined = b" ".join([b"", *texts, b" " * 8])
    is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    return Words(
        joined, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` consecutive words, in order."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    combined = np.zeros(num_shingles, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += word_hashes[offset : offset + num_shingles]
    return mix64(combined)
